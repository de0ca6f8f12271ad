-- One valid row per id: smallest source, then row number.
WITH v AS (
  SELECT DISTINCT ON (source, row_no) source, row_no, id, price FROM raw_listings
  WHERE id IS NOT NULL AND id >= 0 AND price IS NOT NULL AND price > 0
    AND age IS NOT NULL AND NOT isnan(age) AND age >= 0),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source, row_no) AS rn FROM v)
SELECT id, source, row_no, price FROM k WHERE rn = 1
