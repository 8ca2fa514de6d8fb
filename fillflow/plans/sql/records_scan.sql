SELECT * EXCLUDE (note, received_at) FROM raw_fills
