SELECT
    account_id,
    isodow(entered_at)::INTEGER AS entry_weekday,
    hour(entered_at)::INTEGER AS entry_hour,
    count(*) FILTER (trip_type = 'Long') AS long_trips,
    count(*) FILTER (trip_type = 'Short') AS short_trips,
    count(*) FILTER (trip_type = 'Long' AND net > 0) AS long_wins,
    count(*) FILTER (trip_type = 'Short' AND net > 0) AS short_wins,
    sum(if(trip_type = 'Long', net, 0))::DECIMAL(28, 8) AS long_net,
    sum(if(trip_type = 'Short', net, 0))::DECIMAL(28, 8) AS short_net
FROM ${trip_facts}
GROUP BY ALL
