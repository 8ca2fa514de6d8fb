WITH
older AS ${daily_ledger},
newer AS ${refetched_ledger},
both_days AS (
    SELECT account_id, trade_date FROM older INTERSECT SELECT account_id, trade_date FROM newer
),
compared AS (
    SELECT
        account_id, trade_date, filled_at, contract, side, price,
        CASE
            WHEN o.volume IS NULL THEN 'added'
            WHEN n.volume IS NULL THEN 'removed'
            WHEN o.volume <> n.volume OR o.pnl <> n.pnl OR o.fees <> n.fees THEN 'changed'
        END AS change_kind,
        o.volume AS old_volume, n.volume AS new_volume,
        o.pnl AS old_pnl, n.pnl AS new_pnl,
        o.fees AS old_fees, n.fees AS new_fees
    FROM older o
    FULL JOIN newer n USING (account_id, trade_date, filled_at, contract, side, price)
)
SELECT *
FROM compared SEMI JOIN both_days USING (account_id, trade_date)
WHERE change_kind IS NOT NULL
