SELECT
    fetch_id, page_no, attempt,
    entry_no::INTEGER AS entry_no,
    try_cast(entry ->> 'id' AS BIGINT) AS fill_id,
    entry ->> 'timeStamp' AS time_stamp,
    entry ->> 'contractName' AS contract_name,
    entry ->> 'action' AS trade_action,
    try_cast(entry ->> 'lots' AS BIGINT) AS lots,
    try_cast(entry ->> 'price' AS DECIMAL(18, 8)) AS price,
    try_cast(entry ->> 'pl' AS DECIMAL(18, 8)) AS pl,
    try_cast(entry ->> 'fees' AS DECIMAL(18, 8)) AS fees,
    total_pages
FROM (
    SELECT
        * EXCLUDE (entries),
        unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS entry_no
    FROM ${responses}
)
