WITH ledger AS (
    SELECT *, trade_date < date_trunc('month', max(trade_date) OVER ()) AS is_archived
    FROM ${daily_ledger}
)
SELECT
    account_id,
    CASE WHEN is_archived THEN 'month' ELSE 'day' END AS period_kind,
    CASE
        WHEN is_archived THEN date_trunc('month', trade_date)::DATE ELSE trade_date
    END AS period_start,
    count(*) AS row_count,
    count(DISTINCT trade_date) AS day_count,
    sum(volume)::BIGINT AS volume,
    sum(pnl)::DECIMAL(28, 8) AS pnl,
    sum(fees)::DECIMAL(28, 8) AS fees
FROM ledger
GROUP BY ALL
