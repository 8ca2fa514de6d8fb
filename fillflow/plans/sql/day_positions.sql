WITH positions AS (
    SELECT
        *,
        row_number() OVER so_far AS seq,
        (sum(signed_volume) OVER so_far)::BIGINT AS net_position
    FROM ${signed_fills}
    WINDOW so_far AS (
        PARTITION BY account_id, trade_date
        ORDER BY filled_at, contract, side, price ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    *,
    net_position = 0 AS is_flat,
    1 + count(*) FILTER (net_position = 0) OVER (
        PARTITION BY account_id, trade_date
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS trip_no,
    bool_or(net_position = 0) OVER (
        PARTITION BY account_id, trade_date ORDER BY seq DESC
    ) AS is_closed
FROM positions
