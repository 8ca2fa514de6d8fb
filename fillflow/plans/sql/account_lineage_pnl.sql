-- Lines are followed forward from their first account, so accounts in a loop are never reached.
WITH RECURSIVE
nodes AS (
    SELECT account_id, previous_account_id, coalesce(sum(net), 0)::DECIMAL(28, 8) AS own_net
    FROM accounts
    LEFT JOIN ${daily_totals} USING (account_id)
    GROUP BY ALL
),
lines AS (
    SELECT account_id, account_id AS root_account_id, 0 AS depth, own_net AS lifetime_net
    FROM nodes
    WHERE previous_account_id IS NULL
        OR previous_account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT nodes.account_id, root_account_id, depth + 1, (lifetime_net + own_net)::DECIMAL(28, 8)
    FROM lines
    JOIN nodes ON nodes.previous_account_id = lines.account_id
)
SELECT account_id, root_account_id, depth, own_net, lifetime_net
FROM nodes
LEFT JOIN lines USING (account_id)
