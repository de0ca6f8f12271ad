-- Group of the canonical breed from the breed-to-group map, Other by default.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, breed, breed_text FROM raw_listings),
b AS (SELECT term, min(priority) AS priority FROM vocab_terms WHERE kind = 'breed' GROUP BY term),
sub AS (
  SELECT r.source, r.row_no, arg_min(b.term, b.priority) AS found
  FROM r JOIN b ON strpos(r.breed_text, b.term) > 0
  GROUP BY r.source, r.row_no),
c AS (
  SELECT r.source, r.row_no,
    CASE WHEN r.breed IN (SELECT term FROM b) THEN r.breed ELSE coalesce(sub.found, 'Unknown') END AS breed_canonical
  FROM r LEFT JOIN sub USING (source, row_no)),
m AS (SELECT breed, min(group_name) AS group_name FROM breed_group_map GROUP BY breed)
SELECT c.source, c.row_no, c.breed_canonical, coalesce(m.group_name, 'Other') AS breed_group
FROM c LEFT JOIN m ON c.breed_canonical = m.breed
