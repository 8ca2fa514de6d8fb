WITH newer AS ${refetched_ledger}
SELECT * FROM ${daily_ledger} ANTI JOIN newer USING (account_id, trade_date)
UNION ALL
SELECT * FROM newer
