SELECT
    contract,
    time_bucket(INTERVAL 5 MINUTE, filled_at) - to_minutes(earlier_by) AS window_start,
    count(*) AS fill_count,
    sum(if(side = 'Buy', volume, 0))::BIGINT AS buy_lots,
    sum(if(side = 'Buy', 0, volume))::BIGINT AS sell_lots,
    min(price) AS low_price,
    max(price) AS high_price
FROM (SELECT *, unnest([0, 5, 10]) AS earlier_by FROM ${usable_fills})
WHERE loaded_at <= filled_at + INTERVAL 10 MINUTE
GROUP BY ALL
