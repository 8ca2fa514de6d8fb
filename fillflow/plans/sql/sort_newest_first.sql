SELECT
    account_id,
    row_number() OVER (
        PARTITION BY account_id
        ORDER BY filled_at DESC NULLS LAST, contract, side, price, volume, pnl, fees
    ) AS row_no,
    filled_at, contract, side, volume, price, pnl, fees
FROM fills
