SELECT *, round_even(net::DOUBLE * 100, 0) / 100 + 0.0 AS pnl FROM ${trip_net_pnl}
