WITH
older AS (SELECT * FROM ${trip_facts} SEMI JOIN ${refetched_ledger} USING (account_id, trade_date)),
newer AS (WITH fills AS (SELECT * FROM refetched_fills) SELECT * FROM ${trip_facts})
SELECT
    account_id, trade_date, trip_no,
    CASE
        WHEN o.net IS NULL THEN 'insert' WHEN n.net IS NULL THEN 'delete' ELSE 'update'
    END AS change_kind,
    o.trip_size AS old_size, n.trip_size AS new_size,
    o.net AS old_net, n.net AS new_net
FROM older o
FULL JOIN newer n USING (account_id, trade_date, trip_no)
WHERE o.net IS DISTINCT FROM n.net
    OR o.trip_size <> n.trip_size OR o.entered_at <> n.entered_at OR o.exited_at <> n.exited_at
