SELECT * FROM ${daily_ledger}
