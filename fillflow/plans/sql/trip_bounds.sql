SELECT account_id, trade_date, trip_no, entered_at, exited_at, contract AS last_contract
FROM ${trip_facts}
