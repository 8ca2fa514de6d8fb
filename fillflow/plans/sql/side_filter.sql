SELECT account_id, trade_date, filled_at, contract, side, price, trip_no
FROM ${day_positions}
WHERE is_closed AND side IN ('Buy', 'Sell')
