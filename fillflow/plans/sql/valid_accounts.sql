SELECT
    fetch_id,
    regexp_extract(account_text, '^[\t-\r\x{85}\pZ]*([0-9]+)[\t-\r\x{85}\pZ]*$', 1)
        AS account_number
FROM fetch_runs
WHERE account_number <> ''
