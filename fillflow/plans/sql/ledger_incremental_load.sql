SELECT
    account_id, trade_date, filled_at, contract, side, price,
    sum(volume)::BIGINT AS volume,
    sum(pnl)::DECIMAL(28, 8) AS pnl,
    sum(fees)::DECIMAL(28, 8) AS fees,
    count(*) AS fill_count,
    date_trunc('quarter', min(loaded_at))::DATE AS first_batch,
    date_trunc('quarter', max(loaded_at))::DATE AS last_batch
FROM ${usable_fills}
GROUP BY ALL
