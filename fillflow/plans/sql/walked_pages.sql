SELECT *, is_ready AND page_no <= end_page AS was_read
FROM ${responses}
JOIN ${walk_ends} USING (fetch_id)
WHERE is_last_attempt
