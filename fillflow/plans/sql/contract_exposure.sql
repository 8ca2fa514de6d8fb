WITH
positions AS (
    SELECT
        contract, trade_date, filled_at,
        sum(sum(signed_volume)) OVER (PARTITION BY account_id, contract ORDER BY filled_at) AS held,
        held - sum(signed_volume) AS held_before
    FROM ${usable_fills}
    GROUP BY account_id, contract, trade_date, filled_at
),
moments AS (
    SELECT
        contract, trade_date, filled_at,
        sum(greatest(held, 0) - greatest(held_before, 0)) OVER so_far AS longs,
        sum(least(held_before, 0) - least(held, 0)) OVER so_far AS shorts,
        sum((held <> 0)::INTEGER - (held_before <> 0)::INTEGER) OVER so_far AS holding
    FROM positions
    WINDOW so_far AS (PARTITION BY contract ORDER BY filled_at)
)
SELECT
    contract, trade_date,
    last(longs ORDER BY filled_at)::BIGINT AS long_lots,
    last(shorts ORDER BY filled_at)::BIGINT AS short_lots,
    last(holding ORDER BY filled_at)::BIGINT AS holders,
    max(longs + shorts)::BIGINT AS peak_lots,
    first(filled_at ORDER BY longs + shorts DESC, filled_at) AS peak_at
FROM moments
GROUP BY ALL
