WITH RECURSIVE
pairs AS ${mirrored_account_pairs},
links AS (
    SELECT account_a AS account_id, account_b AS other FROM pairs
    UNION ALL
    SELECT account_b, account_a FROM pairs
),
reach AS (
    SELECT account_id, other FROM links
    UNION
    SELECT reach.account_id, links.other FROM reach JOIN links ON links.account_id = reach.other
),
nets AS (SELECT account_id AS other, sum(net) AS net FROM ${daily_totals} GROUP BY ALL),
degrees AS (SELECT account_id, count(*) AS link_count FROM links GROUP BY ALL)
SELECT
    account_id,
    min(other) AS group_id,
    count(*) AS group_size,
    link_count,
    sum(net)::DECIMAL(28, 8) AS group_net
FROM reach
JOIN nets USING (other)
JOIN degrees USING (account_id)
GROUP BY ALL
