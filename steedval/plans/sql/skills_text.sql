-- Skills joined with ', ' in order, null entries skipped; null or empty gives ''.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, skills FROM raw_listings)
SELECT source, row_no,
  coalesce(array_to_string(list_filter(skills, lambda x: x IS NOT NULL), ', '), '') AS skills_text
FROM r
