-- An empty CSV field is null.
SELECT * EXCLUDE (loaded_at) REPLACE (nullif(contract, '') AS contract, nullif(side, '') AS side)
FROM fills
