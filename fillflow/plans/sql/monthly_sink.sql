SELECT date_trunc('month', filled_at)::DATE AS month_start, * EXCLUDE (file_id, line_no)
FROM ${drop_bad_rows}
