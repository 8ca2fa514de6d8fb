WITH entries AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY fetch_id, fill_id ORDER BY page_no, entry_no
        ) > 1 AS is_extra
    FROM ${page_explode}
    SEMI JOIN (SELECT * FROM ${responses} WHERE is_last_attempt) USING (fetch_id, page_no, attempt)
    WHERE fill_id IS NOT NULL
)
SELECT
    fetch_id, fill_id,
    count(*) AS copies,
    min(page_no) AS first_page,
    max(page_no) AS last_page,
    (sum(coalesce(lots, 0)) FILTER (is_extra))::BIGINT AS extra_lots,
    (
        sum(coalesce(pl, 0)) FILTER (is_extra) - sum(coalesce(fees, 0)) FILTER (is_extra)
    )::DECIMAL(28, 8) AS extra_net
FROM entries
GROUP BY ALL
HAVING count(DISTINCT page_no) > 1
