SELECT
    file_id, line_no, account_id,
    try_cast(filled_at AS TIMESTAMP) AS filled_at,
    contract, side,
    try_cast(volume AS BIGINT) AS volume,
    try_cast(price AS DECIMAL(18, 8)) AS price,
    try_cast(pnl AS DECIMAL(18, 8)) AS pnl,
    try_cast(fees AS DECIMAL(18, 8)) AS fees
FROM ${checked_lines}
WHERE reason IS NULL
