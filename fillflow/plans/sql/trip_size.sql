SELECT account_id, trade_date, trip_no, trip_size FROM ${trip_facts}
