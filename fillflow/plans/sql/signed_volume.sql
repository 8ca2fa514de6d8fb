SELECT * EXCLUDE (pnl, fees, fill_count) FROM ${signed_fills}
