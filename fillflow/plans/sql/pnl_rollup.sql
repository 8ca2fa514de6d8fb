WITH labelled AS (
    SELECT
        used.*,
        strftime(filled_at, '%Y-%m') AS in_month,
        coalesce(asset_class, 'unknown') AS in_class,
        coalesce(product, 'unknown') AS in_product
    FROM ${usable_fills} used
    LEFT JOIN contract_specs USING (contract)
)
SELECT
    CASE grouping(in_month, in_class, in_product)
        WHEN 0 THEN 'product' WHEN 1 THEN 'asset_class' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    coalesce(in_month, 'all') AS trade_month,
    coalesce(in_class, 'all') AS asset_class,
    coalesce(in_product, 'all') AS product,
    count(*) AS fill_count,
    count(DISTINCT account_id) AS account_count,
    sum(volume)::BIGINT AS volume,
    sum(pnl)::DECIMAL(28, 8) AS pnl,
    sum(fees)::DECIMAL(28, 8) AS fees,
    sum(pnl - fees)::DECIMAL(28, 8) AS net
FROM labelled
GROUP BY ROLLUP (in_month, in_class, in_product)
HAVING count(*) > 0
