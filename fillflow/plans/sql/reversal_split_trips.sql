WITH
positions AS (
    SELECT
        *,
        row_number() OVER so_far AS seq,
        sum(signed_volume) OVER so_far AS held_after,
        held_after - signed_volume AS held_before
    FROM ${signed_fills}
    WHERE side IN ('Buy', 'Sell') AND volume > 0
    WINDOW so_far AS (PARTITION BY account_id, contract ORDER BY filled_at, side, price)
),
pieces AS (
    SELECT
        *,
        1 AS piece,
        held_before AS start,
        if(held_before * held_after < 0, 0, held_after) AS finish
    FROM positions
    UNION ALL
    SELECT *, 2, 0, held_after FROM positions WHERE held_before * held_after < 0
),
numbered AS (
    SELECT
        *,
        abs(finish - start)::BIGINT AS moved,
        abs(finish) > abs(start) AS opens,
        count(*) FILTER (start = 0) OVER (
            PARTITION BY account_id, contract ORDER BY seq, piece
        ) AS trip_no
    FROM pieces
)
SELECT
    account_id, contract, trip_no,
    CASE WHEN max(finish) > 0 THEN 'Long' ELSE 'Short' END AS trip_type,
    min(filled_at) AS entered_at,
    max(filled_at) AS exited_at,
    (sum(moved) FILTER (opens))::BIGINT AS lots,
    sum(price::DOUBLE * moved) FILTER (opens) / lots AS entry_price,
    sum(price::DOUBLE * moved) FILTER (NOT opens) / lots AS exit_price,
    (sum(pnl) FILTER (piece = 1))::DECIMAL(28, 8) AS pnl,
    sum(fees::DOUBLE * moved / volume) AS fees
FROM numbered
GROUP BY account_id, contract, trip_no
HAVING bool_or(finish = 0)
