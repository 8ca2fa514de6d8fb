-- A walk ends at the first page that is missing or gives a reason to stop.
WITH
pages AS (SELECT * FROM ${responses} WHERE is_last_attempt),
reachable AS (
    SELECT fetch_id, 1 AS page_no FROM pages UNION SELECT fetch_id, page_no + 1 FROM pages
)
SELECT fetch_id, page_no AS end_page, coalesce(stop_reason, 'missing_page') AS outcome
FROM reachable
LEFT JOIN pages USING (fetch_id, page_no)
WHERE attempt IS NULL OR stop_reason IS NOT NULL
QUALIFY page_no = min(page_no) OVER (PARTITION BY fetch_id)
