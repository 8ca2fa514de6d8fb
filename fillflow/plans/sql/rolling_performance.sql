WITH totals AS ${daily_totals}
SELECT
    account_id, today.trade_date,
    count(*) AS trading_days,
    count(*) FILTER (past.net > 0) AS winning_days,
    sum(past.net)::DECIMAL(28, 8) AS total_net,
    avg(past.net) AS mean_net,
    stddev_samp(past.net) AS net_stddev,
    CASE WHEN total_net > 0 THEN max(past.net)::DOUBLE / total_net::DOUBLE END AS best_day_share
FROM totals today
JOIN totals past USING (account_id)
WHERE past.trade_date BETWEEN today.trade_date - 29 AND today.trade_date
GROUP BY account_id, today.trade_date
