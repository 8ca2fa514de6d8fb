WITH
lines AS ${file_lines},
headers AS (SELECT file_id, fields AS names FROM lines WHERE line_no = 1),
bound AS (
    SELECT
        *,
        nullif(fields[list_position(names, 'Timestamp')], '') AS filled_at,
        nullif(fields[list_position(names, 'Contract')], '') AS contract,
        nullif(fields[list_position(names, 'Side')], '') AS side,
        nullif(fields[list_position(names, 'Volume')], '') AS volume,
        nullif(fields[list_position(names, 'Price')], '') AS price,
        nullif(fields[list_position(names, 'PnL')], '') AS pnl,
        nullif(fields[list_position(names, 'Fees')], '') AS fees
    FROM lines
    JOIN headers USING (file_id)
    WHERE line_no > 1 AND line_text <> ''
)
SELECT
    *,
    CASE
        WHEN NOT list_has_all(names, ['Timestamp', 'Contract', 'Side', 'Volume', 'Price'])
            THEN 'missing_column'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN NOT regexp_full_match(
                filled_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            )
            OR filled_at LIKE '0000%'
            OR filled_at IS NOT NULL AND try_cast(filled_at AS TIMESTAMP) IS NULL
            OR NOT regexp_full_match(volume, '-?\d{1,18}')
            OR NOT regexp_full_match(price, '-?\d{1,10}(\.\d{1,8})?')
            OR NOT regexp_full_match(pnl, '-?\d{1,10}(\.\d{1,8})?')
            OR NOT regexp_full_match(fees, '-?\d{1,10}(\.\d{1,8})?')
            THEN 'bad_value'
        WHEN filled_at || contract || side || volume || price IS NULL THEN 'incomplete'
    END AS reason
FROM bound
