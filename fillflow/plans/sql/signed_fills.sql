SELECT *, CASE WHEN side = 'Buy' THEN volume ELSE -volume END AS signed_volume
FROM ${merge_fills}
