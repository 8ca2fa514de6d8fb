SELECT account_id, trade_date, trip_no, trip_type FROM ${trip_facts}
