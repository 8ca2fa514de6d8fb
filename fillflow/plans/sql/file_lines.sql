WITH lines AS (
    SELECT
        file_id, file_name, account_id,
        unnest(texts) AS line_text,
        generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT
            *,
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM export_files
        WHERE ends_with(file_name, '.csv')
    )
)
SELECT
    *,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field:
            if(regexp_full_match(field, '(?s)".*"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM lines
