SELECT
    account_id, filled_at::DATE AS trade_date, filled_at, contract, side, price, loaded_at,
    coalesce(volume, 0) AS volume,
    CASE WHEN side = 'Buy' THEN 1 ELSE -1 END * coalesce(volume, 0) AS signed_volume,
    coalesce(pnl, 0)::DECIMAL(28, 8) AS pnl,
    coalesce(fees, 0)::DECIMAL(28, 8) AS fees
FROM ${drop_null_keys}
