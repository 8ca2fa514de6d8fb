SELECT * FROM ${round_trips}
