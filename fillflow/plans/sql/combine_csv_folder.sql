SELECT file_id, file_name, good.* EXCLUDE (file_id, line_no)
FROM ${drop_bad_rows} good
JOIN export_files USING (file_id)
