SELECT
    account_id,
    date_trunc('week', filled_at)::DATE AS week_start,
    count(*) AS row_count,
    count(DISTINCT file_id) AS file_count,
    sum(volume)::BIGINT AS volume,
    coalesce(sum(pnl), 0)::DECIMAL(28, 8) AS pnl,
    coalesce(sum(fees), 0)::DECIMAL(28, 8) AS fees
FROM ${drop_bad_rows}
GROUP BY ALL
