SELECT account_id, trade_date, filled_at, contract, side, price, seq, trip_no
FROM ${day_positions}
WHERE is_flat
