SELECT
    contract, account_id,
    sum(volume)::BIGINT AS lots_estimate,
    (sum(sum(volume)) OVER (PARTITION BY contract))::BIGINT AS contract_lots
FROM ${usable_fills}
WHERE volume > 0
GROUP BY contract, account_id
QUALIFY lots_estimate * 50 >= contract_lots
