WITH curve AS (
    SELECT
        *,
        (sum(net) OVER (PARTITION BY account_id ORDER BY trade_date))::DECIMAL(28, 8) AS total_net
    FROM ${daily_totals}
)
SELECT
    curve.*,
    (start_balance + total_net)::DECIMAL(28, 8) AS balance,
    (greatest(max(total_net) OVER so_far, 0) - total_net)::DECIMAL(28, 8) AS drawdown
FROM curve
LEFT JOIN accounts USING (account_id)
WINDOW so_far AS (PARTITION BY account_id ORDER BY trade_date)
