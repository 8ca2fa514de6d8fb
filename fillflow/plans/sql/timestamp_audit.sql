SELECT
    account_id, verdict,
    count(*) AS record_count,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) FILTER (filled_at <> broker_time + INTERVAL 1 HOUR) AS odd_shift_count
FROM ${timed_records}
GROUP BY ALL
