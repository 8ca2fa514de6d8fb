WITH
monthly AS (
    SELECT
        date_trunc('month', trade_date)::DATE AS month_start,
        account_id,
        sum(net)::DECIMAL(28, 8) AS net,
        count(*) AS trading_days,
        count(*) FILTER (net > 0) AS winning_days
    FROM ${daily_totals}
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY month_start ORDER BY net DESC) AS place,
        (rank() OVER (PARTITION BY month_start ORDER BY net) - 1)
            / count(*) OVER (PARTITION BY month_start) AS share_beaten
    FROM monthly
)
SELECT this.*, previous.place AS previous_place
FROM ranked this
LEFT JOIN ranked previous
    ON previous.account_id = this.account_id
    AND previous.month_start + INTERVAL 1 MONTH = this.month_start
