SELECT *
FROM fills
WHERE filled_at IS NOT NULL AND contract <> '' AND side <> '' AND price IS NOT NULL
