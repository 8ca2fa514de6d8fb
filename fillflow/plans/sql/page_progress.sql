SELECT
    fetch_id, page_no,
    entry_count AS page_fills,
    (sum(entry_count) OVER (PARTITION BY fetch_id ORDER BY page_no))::BIGINT AS total_fills,
    total_pages
FROM ${walked_pages}
WHERE was_read AND entry_count > 0
