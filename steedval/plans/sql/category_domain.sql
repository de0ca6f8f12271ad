-- Colour, gender and breed values seen in deduplicated listings against the vocabularies.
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
seen AS (
  SELECT 'color' AS column_name, color AS value, count(DISTINCT id) AS listings FROM canon WHERE color IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'gender', gender_canonical, count(DISTINCT id) FROM canon WHERE gender_canonical IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'breed', breed_canonical, count(DISTINCT id) FROM canon WHERE breed_canonical IS NOT NULL GROUP BY 2),
listed AS (
  SELECT DISTINCT 'color' AS column_name, term AS value FROM vocab_terms WHERE kind = 'color' AND term IS NOT NULL
  UNION SELECT DISTINCT 'gender', canonical FROM vocab_terms WHERE kind = 'gender' AND canonical IS NOT NULL
  UNION SELECT DISTINCT 'breed', term FROM vocab_terms WHERE kind = 'breed' AND term IS NOT NULL)
SELECT coalesce(seen.column_name, listed.column_name) AS column_name, coalesce(seen.value, listed.value) AS value,
  coalesce(seen.listings, 0) AS listings, listed.value IS NOT NULL AS in_vocab
FROM seen FULL OUTER JOIN listed ON seen.column_name = listed.column_name AND seen.value = listed.value
