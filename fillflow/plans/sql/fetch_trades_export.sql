WITH
latest AS (
    SELECT fetch_id, account_number
    FROM ${page_scan}
    JOIN fetch_runs USING (fetch_id)
    WHERE fill_count > 0
    QUALIFY row_number() OVER (
        PARTITION BY account_number ORDER BY started_at DESC, fetch_id DESC
    ) = 1
),
raw_fills AS (
    SELECT account_number AS account_id, entries.*
    FROM ${page_explode} entries
    JOIN latest USING (fetch_id)
    SEMI JOIN (SELECT * FROM ${walked_pages} WHERE was_read) USING (fetch_id, page_no, attempt)
)
SELECT * RENAME (account_id AS account_number) FROM ${normalize_fills}
