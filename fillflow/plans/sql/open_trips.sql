SELECT
    account_id, trade_date,
    last(net_position ORDER BY seq) AS net_position,
    CASE WHEN first(side ORDER BY seq) = 'Sell' THEN 'Short' ELSE 'Long' END AS trip_type,
    last(contract ORDER BY seq) AS contract,
    min(filled_at) AS entered_at,
    max(filled_at) AS last_at,
    count(*) AS row_count,
    sum(volume)::BIGINT AS trip_size,
    sum(pnl - fees)::DECIMAL(28, 8) AS net
FROM ${day_positions}
WHERE NOT is_closed
GROUP BY ALL
