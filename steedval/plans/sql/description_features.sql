-- Lower-cased description (null as '') and its length in characters.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, description FROM raw_listings)
SELECT source, row_no, lower(coalesce(description, '')) AS description_lower,
  CAST(length(lower(coalesce(description, ''))) AS INTEGER) AS desc_len
FROM r
