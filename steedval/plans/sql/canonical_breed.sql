-- Exact vocabulary breed, else the smallest-priority breed found in the raw text, else Unknown.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, breed, breed_text FROM raw_listings),
b AS (SELECT term, min(priority) AS priority FROM vocab_terms WHERE kind = 'breed' GROUP BY term),
sub AS (
  SELECT r.source, r.row_no, arg_min(b.term, b.priority) AS found
  FROM r JOIN b ON strpos(r.breed_text, b.term) > 0
  GROUP BY r.source, r.row_no)
SELECT r.source, r.row_no, r.breed, r.breed_text,
  CASE WHEN r.breed IN (SELECT term FROM b) THEN r.breed ELSE coalesce(sub.found, 'Unknown') END AS breed_canonical
FROM r LEFT JOIN sub USING (source, row_no)
