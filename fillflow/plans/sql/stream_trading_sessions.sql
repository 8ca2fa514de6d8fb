WITH
paused AS (
    SELECT
        *,
        filled_at > lag(filled_at) OVER (PARTITION BY account_id ORDER BY filled_at)
            + INTERVAL 30 MINUTE AS follows_pause
    FROM ${usable_fills}
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY account_id ORDER BY filled_at) AS sitting
    FROM paused
)
SELECT
    account_id,
    min(filled_at) AS started_at,
    max(filled_at) AS ended_at,
    count(*) AS fill_count,
    sum(volume)::BIGINT AS volume,
    sum(pnl - fees)::DECIMAL(28, 8) AS net
FROM numbered
GROUP BY account_id, sitting
