SELECT account_id, fill_id, broker_time, filled_at FROM ${timed_records}
