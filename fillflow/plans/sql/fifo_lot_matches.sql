WITH ranges AS (
    SELECT
        *,
        sum(volume) OVER (
            PARTITION BY account_id, contract, side ORDER BY filled_at, price
        ) AS finish,
        finish - volume AS start
    FROM ${merge_fills}
    WHERE volume > 0
)
SELECT
    account_id, contract,
    row_number() OVER (PARTITION BY account_id, contract ORDER BY b.start, s.start) AS match_no,
    (least(b.finish, s.finish) - greatest(b.start, s.start))::BIGINT AS lots,
    b.filled_at AS bought_at, b.price AS buy_price,
    s.filled_at AS sold_at, s.price AS sell_price,
    CASE WHEN b.filled_at <= s.filled_at THEN 'Long' ELSE 'Short' END AS trip_type,
    (s.price::DECIMAL(28, 8) - b.price)::DOUBLE * lots * point_value::DOUBLE AS gain
FROM (SELECT * FROM ranges WHERE side = 'Buy') b
JOIN (SELECT * FROM ranges WHERE side = 'Sell') s USING (account_id, contract)
LEFT JOIN contract_specs USING (contract)
WHERE b.start < s.finish AND s.start < b.finish
