WITH trips AS ${trip_facts}
SELECT
    account_id,
    CASE sign(previous.net)
        WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'even'
    END AS previous_outcome,
    count(*) AS trip_count,
    count(*) FILTER (this.net > 0) AS wins,
    sum(this.net)::DECIMAL(28, 8) AS total_net,
    count(*) FILTER (this.trip_size > previous.trip_size) AS larger_count,
    avg(epoch_us(this.entered_at) - epoch_us(previous.exited_at)) / 1e6 AS mean_pause_seconds
FROM trips this
JOIN trips previous USING (account_id, trade_date)
WHERE previous.trip_no = this.trip_no - 1
GROUP BY ALL
