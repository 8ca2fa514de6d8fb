SELECT account_id, trade_date, filled_at, contract, side, price, trip_no, is_closed
FROM ${day_positions}
