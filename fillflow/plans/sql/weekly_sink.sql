SELECT date_trunc('week', filled_at)::DATE AS week_start, * EXCLUDE (file_id, line_no)
FROM ${drop_bad_rows}
