SELECT * FROM ${round_trips} SEMI JOIN ${latest_day_scan} USING (account_id, trade_date)
