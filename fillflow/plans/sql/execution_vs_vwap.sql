WITH
traded AS (
    SELECT *, date_trunc('hour', filled_at) AS clock_hour, price::DECIMAL(28, 8) * volume AS paid
    FROM ${usable_fills}
    WHERE side IN ('Buy', 'Sell') AND volume > 0 AND price > 0
),
compared AS (
    SELECT
        *,
        (sum(paid) OVER market - sum(paid) OVER own)::DOUBLE
            / nullif(sum(volume) OVER market - sum(volume) OVER own, 0) AS benchmark
    FROM traded
    WINDOW
        market AS (PARTITION BY contract, clock_hour),
        own AS (PARTITION BY contract, clock_hour, account_id)
)
SELECT
    account_id, contract, side,
    sum(volume)::BIGINT AS lots,
    coalesce(sum(volume) FILTER (benchmark IS NOT NULL), 0)::BIGINT AS compared_lots,
    (sum(paid) FILTER (benchmark IS NOT NULL))::DOUBLE / compared_lots AS own_price,
    sum(benchmark * volume) / compared_lots AS market_price
FROM compared
GROUP BY account_id, contract, side
