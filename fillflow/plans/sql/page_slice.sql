SELECT *, (count(*) OVER (PARTITION BY account_id) + 24) // 25 AS total_pages
FROM ${sort_newest_first}
QUALIFY row_no BETWEEN 26 AND 50
