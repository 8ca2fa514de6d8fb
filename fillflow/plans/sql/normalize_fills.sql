SELECT
    account_id, filled_at, nullif(contract_name, '') AS contract, nullif(trade_action, '') AS side,
    lots AS volume, price, pl AS pnl, fees
FROM ${timed_records}
