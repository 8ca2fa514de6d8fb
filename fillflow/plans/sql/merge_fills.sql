SELECT
    account_id, filled_at::DATE AS trade_date, filled_at, contract, side, price,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(pnl), 0)::DECIMAL(28, 8) AS pnl,
    coalesce(sum(fees), 0)::DECIMAL(28, 8) AS fees,
    count(*) AS fill_count
FROM ${drop_null_keys}
GROUP BY ALL
