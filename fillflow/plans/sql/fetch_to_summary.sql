WITH fills AS (SELECT * RENAME (account_number AS account_id) FROM ${fetch_trades_export})
SELECT * RENAME (account_id AS account_number) FROM ${latest_round_trips}
