SELECT account_id, trade_date, trip_no, mean_sell_price, mean_buy_price FROM ${trip_facts}
