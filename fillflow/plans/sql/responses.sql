WITH documents AS (
    SELECT DISTINCT
        fetch_id, page_no, attempt, http_status,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM trade_pages
)
SELECT
    fetch_id, page_no, attempt,
    http_status < 400 AND coalesce(json_type(doc) = 'OBJECT', false) AS is_ready,
    CASE WHEN is_ready THEN json_extract(doc, '$.account.trades[*]') END AS entries,
    coalesce(len(entries), 0) AS entry_count,
    try_cast(doc ->> '$.account.tradesPagination.totalPages' AS INTEGER) AS total_pages,
    CASE
        WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT is_ready THEN 'bad_json'
        WHEN entry_count = 0 THEN 'empty_page'
        WHEN coalesce(total_pages, 0) <= page_no THEN 'last_page'
    END AS stop_reason,
    attempt = max(attempt) OVER (PARTITION BY fetch_id, page_no) AS is_last_attempt
FROM documents
