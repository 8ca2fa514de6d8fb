SELECT account_id, trade_date, trip_no, row_count, fill_count FROM ${trip_facts}
