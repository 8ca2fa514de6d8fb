SELECT
    account_id, trade_date,
    count(*) AS fill_count,
    sum(volume)::BIGINT AS volume,
    sum(pnl)::DECIMAL(28, 8) AS pnl,
    sum(fees)::DECIMAL(28, 8) AS fees,
    sum(pnl - fees)::DECIMAL(28, 8) AS net
FROM ${usable_fills}
GROUP BY ALL
