WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY account_id ORDER BY trade_date, trip_no) AS seq,
        seq - row_number() OVER (
            PARTITION BY account_id, sign(net) ORDER BY trade_date, trip_no
        ) AS run,
        CASE WHEN net > 0 THEN 'win' WHEN net < 0 THEN 'loss' END AS outcome
    FROM ${trip_facts}
)
SELECT
    account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY min(seq)) AS streak_no,
    outcome,
    count(*) AS trip_count,
    sum(net)::DECIMAL(28, 8) AS net,
    min(entered_at) AS started_at,
    max(exited_at) AS ended_at
FROM runs
WHERE outcome IS NOT NULL
GROUP BY account_id, outcome, run
HAVING count(*) >= 3
