SELECT account_id, fill_id, time_stamp, broker_time FROM ${timed_records}
