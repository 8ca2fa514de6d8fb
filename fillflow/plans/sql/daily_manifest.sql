SELECT
    account_id, trade_date,
    'trades_merged_' || strftime(trade_date, '%Y-%m-%d') || '.csv' AS file_label,
    count(*) AS row_count,
    sum(fill_count)::BIGINT AS fill_count,
    trade_date = max(trade_date) OVER (PARTITION BY account_id) AS is_latest
FROM ${merge_fills}
GROUP BY account_id, trade_date
