WITH walks AS (
    SELECT
        fetch_id, outcome, end_page,
        sum(entry_count) FILTER (was_read AND outcome IN ('empty_page', 'last_page')) AS fills,
        count(*) FILTER (page_no > end_page) AS ignored
    FROM ${walked_pages}
    GROUP BY ALL
)
SELECT
    fetch_id, account_number,
    coalesce(outcome, 'missing_page') AS outcome,
    coalesce(end_page, 1) AS end_page,
    coalesce(fills, 0)::BIGINT AS fill_count,
    coalesce(ignored, 0) AS ignored_pages
FROM ${valid_accounts}
LEFT JOIN walks USING (fetch_id)
UNION ALL
SELECT fetch_id, NULL, 'bad_account', NULL, 0, NULL
FROM fetch_runs ANTI JOIN ${valid_accounts} USING (fetch_id)
