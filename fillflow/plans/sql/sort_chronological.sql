SELECT account_id, trade_date, filled_at, contract, side, price, seq FROM ${day_positions}
