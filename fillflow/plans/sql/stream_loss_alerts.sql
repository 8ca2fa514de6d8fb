WITH
running AS (
    SELECT
        *,
        sum(pnl - fees) OVER (PARTITION BY account_id, trade_date ORDER BY filled_at) AS net_so_far
    FROM ${usable_fills}
    JOIN accounts USING (account_id)
    WHERE daily_loss_limit > 0
),
breaches AS (
    SELECT account_id, trade_date, min(filled_at) AS breached_at
    FROM running
    WHERE net_so_far <= -daily_loss_limit
    GROUP BY ALL
)
SELECT
    account_id, trade_date, breached_at,
    (sum(pnl - fees) FILTER (filled_at <= breached_at))::DECIMAL(28, 8) AS net_at_breach,
    sum(pnl - fees)::DECIMAL(28, 8) AS day_net,
    count(*) FILTER (filled_at > breached_at) AS later_fills
FROM running
JOIN breaches USING (account_id, trade_date)
GROUP BY ALL
