SELECT
    * EXCLUDE (note),
    count(*) OVER same_fill AS deliveries,
    count(DISTINCT (time_stamp, contract_name, trade_action, lots, price, pl, fees))
        OVER same_fill AS versions
FROM raw_fills
WHERE fill_id IS NOT NULL
WINDOW same_fill AS (PARTITION BY account_id, fill_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, fill_id
    ORDER BY
        received_at DESC, time_stamp DESC NULLS LAST, contract_name DESC NULLS LAST,
        trade_action DESC NULLS LAST, lots DESC NULLS LAST, price DESC NULLS LAST,
        pl DESC NULLS LAST, fees DESC NULLS LAST
)
