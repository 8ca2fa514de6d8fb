SELECT
    period_kind, account_id,
    date_trunc(period_kind, filled_at)::DATE AS period_start,
    count(*) AS row_count,
    sum(volume)::BIGINT AS volume,
    coalesce(sum(pnl), 0)::DECIMAL(28, 8) AS pnl,
    coalesce(sum(fees), 0)::DECIMAL(28, 8) AS fees,
    min(filled_at) AS first_at,
    max(filled_at) AS last_at
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM ${drop_bad_rows})
GROUP BY ALL
