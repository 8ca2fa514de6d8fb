WITH
contents AS (
    SELECT
        file_id,
        any_value(fields) FILTER (line_no = 1) AS names,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM ${file_lines}
    GROUP BY ALL
),
checked AS (
    SELECT
        file_id, data_lines,
        nullif(array_to_string(list_filter(
            ['Timestamp', 'Contract', 'Side', 'Volume', 'Price'],
            lambda required: NOT list_contains(names, required)
        ), ','), '') AS missing_names,
        first_value(file_id) OVER (
            PARTITION BY account_id, file_text ORDER BY modified_at, file_id
        ) AS original_id
    FROM export_files
    JOIN contents USING (file_id)
    WHERE file_text <> ''
)
SELECT
    file_id, account_id,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN data_lines IS NULL THEN 'empty'
        WHEN missing_names IS NOT NULL THEN 'missing_columns'
        WHEN data_lines = 0 THEN 'header_only'
        ELSE 'ok'
    END AS file_status,
    missing_names, data_lines,
    nullif(original_id, file_id) AS copy_of
FROM export_files
LEFT JOIN checked USING (file_id)
