WITH ranked AS (
    SELECT
        lines.*,
        filled_at::DATE AS trade_date,
        dense_rank() OVER (same_day ORDER BY modified_at DESC, file_id DESC) AS age,
        count(DISTINCT file_id) OVER same_day - 1 AS superseded_files
    FROM ${used_lines} lines
    JOIN export_files USING (file_id, account_id)
    WINDOW same_day AS (PARTITION BY account_id, filled_at::DATE)
)
SELECT
    account_id, trade_date, filled_at, contract, side, price,
    sum(volume)::BIGINT AS volume,
    sum(pnl)::DECIMAL(28, 8) AS pnl,
    sum(fees)::DECIMAL(28, 8) AS fees,
    count(*) AS line_count,
    file_id, superseded_files
FROM ranked
WHERE age = 1
GROUP BY ALL
