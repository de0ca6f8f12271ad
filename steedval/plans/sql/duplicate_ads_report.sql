-- Ids held by two or more distinct stored rows, their spread and the copy cleaning keeps.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, id, price, age FROM raw_listings WHERE id IS NOT NULL),
v AS (
  SELECT id, source, row_no, row_number() OVER (PARTITION BY id ORDER BY source, row_no) AS rn FROM r
  WHERE id >= 0 AND price IS NOT NULL AND price > 0 AND age IS NOT NULL AND NOT isnan(age) AND age >= 0),
g AS (SELECT id, count(*) AS copies, count(DISTINCT source) AS sources, min(price) AS min_price, max(price) AS max_price
      FROM r GROUP BY id HAVING count(*) >= 2)
SELECT g.id, g.copies, g.sources, g.min_price, g.max_price, v.source AS kept_source, v.row_no AS kept_row_no
FROM g LEFT JOIN v ON g.id = v.id AND v.rn = 1
