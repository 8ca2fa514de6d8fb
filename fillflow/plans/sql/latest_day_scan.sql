SELECT *
FROM ${daily_ledger}
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY account_id)
