SELECT
    account_id, trade_date, trip_no, contract, trip_type,
    strftime(entered_at, '%m/%d/%Y %H:%M:%S') AS entered_at,
    strftime(exited_at, '%m/%d/%Y %H:%M:%S') AS exited_at,
    trip_size,
    round_even(mean_sell_price * 100, 0) / 100 + 0.0 AS entry_price,
    round_even(mean_buy_price * 100, 0) / 100 + 0.0 AS exit_price,
    round_even(net::DOUBLE * 100, 0) / 100 + 0.0 AS pnl
FROM ${trip_facts}
