SELECT
    account_id, time_stamp AS filled_at, contract_name AS contract, trade_action AS side,
    lots AS volume, price, pl AS pnl, fees
FROM raw_fills
