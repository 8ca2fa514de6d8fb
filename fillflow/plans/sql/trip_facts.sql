SELECT
    account_id, trade_date, trip_no,
    last(contract ORDER BY seq) AS contract,
    count(DISTINCT contract) AS contracts,
    CASE WHEN first(side ORDER BY seq) = 'Sell' THEN 'Short' ELSE 'Long' END AS trip_type,
    first(price ORDER BY seq) AS first_price,
    min(filled_at) AS entered_at,
    max(filled_at) AS exited_at,
    (epoch_us(max(filled_at)) - epoch_us(min(filled_at))) / 1e6 AS held_seconds,
    count(*) AS row_count,
    sum(fill_count)::BIGINT AS fill_count,
    sum(volume)::BIGINT AS trip_size,
    (sum(price) FILTER (side = 'Sell'))::DOUBLE
        / count(*) FILTER (side = 'Sell') AS mean_sell_price,
    (sum(price) FILTER (side = 'Buy'))::DOUBLE / count(*) FILTER (side = 'Buy') AS mean_buy_price,
    (sum(pnl) - sum(fees))::DECIMAL(28, 8) AS net,
    bool_or(net_position > 0) AND bool_or(net_position < 0) AS reverses
FROM ${day_positions}
WHERE is_closed
GROUP BY ALL
