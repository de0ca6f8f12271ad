-- Per listing and vocabulary skill: 1 when the flattened skills text contains it.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, skills FROM raw_listings),
k AS (SELECT DISTINCT term FROM vocab_terms WHERE kind = 'skill' AND term IS NOT NULL)
SELECT r.source, r.row_no, k.term AS skill,
  CASE WHEN strpos(coalesce(array_to_string(list_filter(r.skills, lambda x: x IS NOT NULL), ', '), ''), k.term) > 0 THEN 1 ELSE 0 END AS flag
FROM r, k
