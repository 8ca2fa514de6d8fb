WITH verdicts AS (
    SELECT
        account_id, filled_at,
        account_id NOT IN (SELECT account_id FROM accounts) AS unknown_account,
        contract <> '' AND product IS NULL AS unknown_contract,
        side NOT IN ('', 'Buy', 'Sell') AS unknown_side,
        volume <= 0 AS bad_volume,
        price <= 0 AS bad_price,
        CASE WHEN tick_size > 0 THEN price % tick_size <> 0 END AS off_tick,
        filled_at::DATE > expires_on AS expired
    FROM fills
    LEFT JOIN contract_specs USING (contract)
)
SELECT
    account_id, rule_name,
    count(*) AS fill_count,
    min(filled_at) AS first_at,
    max(filled_at) AS last_at
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (account_id, filled_at))
    INTO NAME rule_name VALUE is_broken)
WHERE is_broken
GROUP BY ALL
