SELECT
    account_id,
    count(*) AS trip_count,
    count(*) FILTER (net > 0) AS wins,
    count(*) FILTER (net < 0) AS losses,
    wins / trip_count AS win_rate,
    sum(net)::DECIMAL(28, 8) AS total_net,
    avg(net) AS mean_net,
    max(net) AS best_net,
    min(net) AS worst_net,
    sum(greatest(net, 0))::DOUBLE / (sum(-net) FILTER (net < 0))::DOUBLE AS profit_factor,
    median(held_seconds) AS median_seconds
FROM ${trip_facts}
GROUP BY account_id
