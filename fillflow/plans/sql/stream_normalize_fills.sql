SELECT
    account_id, fill_id, filled_at,
    nullif(contract_name, '') AS contract, nullif(trade_action, '') AS side,
    lots AS volume, price, pl AS pnl, fees
FROM ${timed_records}
WHERE verdict = 'ok'
QUALIFY fill_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY account_id, fill_id, time_stamp, contract_name, trade_action, lots, price, pl, fees
)
