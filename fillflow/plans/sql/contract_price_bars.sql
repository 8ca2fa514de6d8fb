SELECT
    contract,
    time_bucket(INTERVAL 5 MINUTE, filled_at) AS bar_start,
    first(price ORDER BY filled_at, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY filled_at, price) AS close_price,
    sum(volume)::BIGINT AS volume,
    coalesce(sum(volume) FILTER (side = 'Buy'), 0)::BIGINT AS buy_volume,
    count(*) AS fill_count,
    sum(price::DOUBLE * volume) / sum(volume) AS vwap
FROM ${usable_fills}
WHERE volume > 0 AND price > 0
GROUP BY ALL
