WITH
used AS ${usable_fills},
marks AS (
    SELECT contract, trade_date, last(price ORDER BY filled_at, price) AS mark_price
    FROM used
    GROUP BY ALL
),
changes AS (
    SELECT account_id, contract, trade_date, sum(signed_volume) AS lots FROM used GROUP BY ALL
)
SELECT
    account_id, contract, m.trade_date,
    sum(lots)::BIGINT AS net_position,
    max(c.trade_date) AS last_traded_on,
    mark_price,
    net_position * mark_price::DOUBLE * point_value::DOUBLE AS market_value
FROM marks m
JOIN changes c USING (contract)
LEFT JOIN contract_specs USING (contract)
WHERE c.trade_date <= m.trade_date
GROUP BY account_id, contract, m.trade_date, mark_price, point_value
HAVING net_position <> 0
