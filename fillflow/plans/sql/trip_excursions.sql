WITH moves AS (
    SELECT
        t.account_id, trade_date, trip_no, contract, trip_type, first_price,
        count(*) AS market_fills,
        max(price) AS high_price,
        min(price) AS low_price
    FROM ${trip_facts} t
    JOIN ${merge_fills} USING (contract, trade_date)
    WHERE contracts = 1 AND filled_at BETWEEN entered_at AND exited_at
    GROUP BY ALL
)
SELECT
    moves.*,
    if(trip_type = 'Long', rise, fall)::DECIMAL(28, 8) AS best_move,
    if(trip_type = 'Long', fall, rise)::DECIMAL(28, 8) AS worst_move
FROM moves, LATERAL (
    SELECT
        high_price::DECIMAL(28, 8) - first_price AS rise,
        first_price::DECIMAL(28, 8) - low_price AS fall
)
