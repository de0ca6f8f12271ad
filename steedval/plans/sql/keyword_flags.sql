-- Per listing and distinct keyword: 1 when the lower-cased description contains it.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, description FROM raw_listings),
k AS (SELECT DISTINCT term FROM vocab_terms WHERE kind = 'keyword' AND term IS NOT NULL)
SELECT r.source, r.row_no, k.term AS keyword,
  CASE WHEN strpos(lower(coalesce(r.description, '')), k.term) > 0 THEN 1 ELSE 0 END AS flag
FROM r, k
