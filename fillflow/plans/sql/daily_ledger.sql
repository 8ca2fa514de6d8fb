SELECT * EXCLUDE (fill_count) FROM ${merge_fills}
