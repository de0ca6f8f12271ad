-- Listings per canonical breed over deduplicated listings, ranked largest first.
WITH valid AS (
  SELECT DISTINCT ON (source, row_no) * FROM raw_listings
  WHERE id IS NOT NULL AND id >= 0 AND price IS NOT NULL AND price > 0
    AND age IS NOT NULL AND NOT isnan(age) AND age >= 0),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source, row_no) AS rn FROM valid) WHERE rn = 1),
b AS (SELECT term, min(priority) AS priority FROM vocab_terms WHERE kind = 'breed' GROUP BY term),
g AS (SELECT term, arg_min(canonical, priority) AS canonical FROM vocab_terms WHERE kind = 'gender' GROUP BY term),
found AS (
  SELECT kept.id, arg_min(b.term, b.priority) AS found
  FROM kept JOIN b ON strpos(kept.breed_text, b.term) > 0 GROUP BY kept.id),
canon AS (
  SELECT kept.*,
    CASE WHEN kept.breed IN (SELECT term FROM b) THEN kept.breed ELSE coalesce(found.found, 'Unknown') END AS breed_canonical,
    coalesce(g.canonical, '') AS gender_canonical
  FROM kept LEFT JOIN found ON kept.id = found.id LEFT JOIN g ON kept.gender = g.term),
c AS (SELECT breed_canonical AS breed, count(*) AS listings FROM canon GROUP BY breed_canonical)
SELECT breed, listings, CAST(row_number() OVER (ORDER BY listings DESC, breed) AS INTEGER) AS rank FROM c
