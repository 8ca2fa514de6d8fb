SELECT
    file_id, account_id, line_no, contract, side,
    filled_at::TIMESTAMP AS filled_at,
    coalesce(split_part(volume, '.', 1), '0')::BIGINT AS volume,
    price::DECIMAL(18, 8) AS price,
    coalesce(pnl, '0')::DECIMAL(28, 8) AS pnl,
    coalesce(fees, '0')::DECIMAL(28, 8) AS fees
FROM ${checked_lines}
WHERE reason IS DISTINCT FROM 'missing_column'
    AND len(fields) = len(names)
    AND contract || side IS NOT NULL
    AND regexp_full_match(
        filled_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
    )
    AND year(try_cast(filled_at AS TIMESTAMP)) > 0
    AND regexp_full_match(coalesce(volume, '0'), '-?\d{1,18}(\.0+)?')
    AND regexp_full_match(price, '-?\d{1,10}(\.\d{1,8})?')
    AND regexp_full_match(coalesce(pnl, '0'), '-?\d{1,10}(\.\d{1,8})?')
    AND regexp_full_match(coalesce(fees, '0'), '-?\d{1,10}(\.\d{1,8})?')
