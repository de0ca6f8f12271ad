-- Canonical gender through the alias vocabulary; anything else is the empty string.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, gender FROM raw_listings),
g AS (SELECT term, arg_min(canonical, priority) AS canonical FROM vocab_terms WHERE kind = 'gender' GROUP BY term)
SELECT r.source, r.row_no, r.gender, coalesce(g.canonical, '') AS gender_canonical
FROM r LEFT JOIN g ON r.gender = g.term
