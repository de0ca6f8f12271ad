-- Rows with an id, a positive price and a real non-negative age.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, id, price, age FROM raw_listings)
SELECT source, row_no, id, price, age FROM r
WHERE id IS NOT NULL AND id >= 0 AND price IS NOT NULL AND price > 0
  AND age IS NOT NULL AND NOT isnan(age) AND age >= 0
