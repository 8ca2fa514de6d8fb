SELECT
    account_id, trade_date, filled_at, contract, side, price, volume,
    quantile_disc(price, 0.5) OVER peers AS median_price,
    count(*) OVER peers AS peer_count
FROM ${merge_fills}
WINDOW peers AS (PARTITION BY contract, trade_date)
QUALIFY peer_count >= 5 AND abs(price::DECIMAL(28, 8) - median_price) * 10 > abs(median_price)
