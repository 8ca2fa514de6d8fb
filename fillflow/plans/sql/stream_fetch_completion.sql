SELECT
    fetch_id,
    outcome IN ('empty_page', 'last_page') AS is_complete,
    CASE WHEN NOT is_complete THEN end_page END AS waiting_for_page,
    (count(*) FILTER (was_read))::INTEGER AS page_count,
    sum(if(was_read, entry_count, 0))::BIGINT AS fill_count
FROM ${walked_pages}
GROUP BY fetch_id, outcome, end_page
