WITH
summed AS (
    SELECT
        account_id, exited_at,
        row_number() OVER so_far AS seq,
        sum(net) OVER so_far AS total,
        lead(exited_at) OVER so_far AS next_exit
    FROM ${trip_facts}
    WINDOW so_far AS (PARTITION BY account_id ORDER BY trade_date, trip_no)
),
below AS (
    SELECT
        *,
        greatest(max(total) OVER (PARTITION BY account_id ORDER BY seq), 0) - total AS shortfall
    FROM summed
    QUALIFY shortfall > 0
),
runs AS (SELECT *, seq - row_number() OVER (PARTITION BY account_id ORDER BY seq) AS run FROM below)
SELECT
    account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY run) AS episode_no,
    count(*) AS trip_count,
    max(shortfall)::DECIMAL(28, 8) AS depth,
    first(exited_at ORDER BY seq) AS started_at,
    first(exited_at ORDER BY shortfall DESC, seq) AS trough_at,
    last(next_exit ORDER BY seq) AS recovered_at
FROM runs
GROUP BY account_id, run
