SELECT account_id, trade_date, trip_no, net FROM ${trip_facts}
