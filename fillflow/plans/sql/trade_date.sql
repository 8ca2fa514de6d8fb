SELECT *, filled_at::DATE AS trade_date FROM ${convert_zone}
