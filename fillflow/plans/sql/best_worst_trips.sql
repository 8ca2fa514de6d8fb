SELECT
    account_id,
    date_trunc('month', trade_date)::DATE AS month_start,
    if(net > 0, 'best', 'worst') AS list_name,
    (row_number() OVER (
        PARTITION BY account_id, month_start, list_name ORDER BY abs(net) DESC, trade_date, trip_no
    ))::INTEGER AS place,
    trade_date, trip_no, contract, net
FROM ${trip_facts}
WHERE net <> 0
QUALIFY place <= 3
