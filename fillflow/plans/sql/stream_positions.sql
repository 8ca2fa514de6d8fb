SELECT
    account_id, contract,
    sum(if(side = 'Buy', volume, 0))::BIGINT AS bought_lots,
    sum(if(side = 'Buy', 0, volume))::BIGINT AS sold_lots,
    bought_lots - sold_lots AS net_position,
    sum(pnl - fees)::DECIMAL(28, 8) AS net,
    max(filled_at) AS last_at,
    last(price ORDER BY filled_at, price) AS last_price
FROM ${usable_fills}
GROUP BY account_id, contract
