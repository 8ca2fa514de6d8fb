WITH
positions AS (
    SELECT *, row_number() OVER so_far AS seq, sum(signed_volume) OVER so_far AS net_position
    FROM ${signed_fills}
    WINDOW so_far AS (PARTITION BY account_id, contract ORDER BY filled_at, side, price)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (net_position = signed_volume)
            OVER (PARTITION BY account_id, contract ORDER BY seq) AS trip_no
    FROM positions
),
trips AS (
    SELECT
        account_id, contract, trip_no,
        first(side ORDER BY seq) = 'Sell' AS is_short,
        min(filled_at) AS entered_at,
        max(filled_at) AS exited_at,
        sum(volume)::BIGINT AS trip_size,
        avg(price) FILTER (side = 'Buy') AS bought,
        avg(price) FILTER (side = 'Sell') AS sold,
        sum(pnl - fees)::DECIMAL(28, 8) AS net
    FROM numbered
    GROUP BY ALL
    HAVING sum(signed_volume) = 0
)
SELECT
    account_id, contract, trip_no,
    CASE WHEN is_short THEN 'Short' ELSE 'Long' END AS trip_type,
    entered_at, exited_at,
    (exited_at::DATE - entered_at::DATE)::INTEGER AS nights,
    trip_size,
    CASE WHEN is_short THEN sold ELSE bought END AS entry_price,
    CASE WHEN is_short THEN bought ELSE sold END AS exit_price,
    net
FROM trips
