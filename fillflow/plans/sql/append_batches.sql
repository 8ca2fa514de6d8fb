SELECT 'fills' AS batch_name, * FROM fills
UNION ALL
SELECT 'refetched_fills', *, NULL FROM refetched_fills
UNION ALL
SELECT
    'raw_fills', account_id, filled_at, contract_name, trade_action,
    lots, price, pl, fees, received_at
FROM ${timed_records}
