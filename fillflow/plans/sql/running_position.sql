SELECT
    account_id, trade_date, seq, filled_at, contract, side, price,
    signed_volume, net_position, is_flat, trip_no, is_closed
FROM ${day_positions}
