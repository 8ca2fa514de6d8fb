WITH
positions AS ${day_positions},
placed AS (
    SELECT
        account_id, trade_date, seq, trip_no, is_closed,
        coalesce(fills.pnl, 0)::DECIMAL(28, 8) - coalesce(fills.fees, 0) AS net
    FROM fills
    LEFT JOIN positions USING (account_id, filled_at, contract, side, price)
)
SELECT
    account_id,
    count(*) AS input_rows,
    count(*) FILTER (is_closed IS NULL) AS dropped_rows,
    count(*) FILTER (is_closed) AS closed_rows,
    count(*) FILTER (NOT is_closed) AS open_rows,
    sum(net)::DECIMAL(28, 8) AS input_net,
    sum(if(is_closed IS NULL, net, 0))::DECIMAL(28, 8) AS dropped_net,
    sum(if(is_closed, net, 0))::DECIMAL(28, 8) AS closed_net,
    sum(if(NOT is_closed, net, 0))::DECIMAL(28, 8) AS open_net,
    count(DISTINCT (trade_date, seq)) FILTER (seq IS NOT NULL) AS merged_rows,
    count(DISTINCT (trade_date, trip_no)) FILTER (is_closed) AS trip_count
FROM placed
GROUP BY ALL
