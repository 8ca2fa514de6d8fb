SELECT account_id, filled_at, strftime(filled_at, '%m/%d/%Y %H:%M:%S') AS printed_at FROM fills
