SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN filled_at IS NULL THEN 'filled_at' END,
        CASE WHEN coalesce(contract, '') = '' THEN 'contract' END,
        CASE WHEN coalesce(side, '') = '' THEN 'side' END,
        CASE WHEN volume IS NULL THEN 'volume' END,
        CASE WHEN price IS NULL THEN 'price' END
    ) AS missing_fields
FROM fills
WHERE missing_fields <> ''
