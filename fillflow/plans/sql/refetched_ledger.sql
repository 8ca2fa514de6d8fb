WITH fills AS (SELECT * FROM refetched_fills)
SELECT * FROM ${daily_ledger}
