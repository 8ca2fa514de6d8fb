WITH carried AS (
    SELECT
        account_id, trade_date,
        sum(sum(signed_volume)) OVER (PARTITION BY account_id ORDER BY trade_date)
            <> sum(signed_volume) AS carried_in
    FROM ${usable_fills}
    GROUP BY account_id, trade_date
)
SELECT account_id, trade_date, trip_no, contracts > 1 AS mixes_contracts, reverses, carried_in, net
FROM ${trip_facts}
JOIN carried USING (account_id, trade_date)
WHERE mixes_contracts OR reverses OR carried_in
