-- Nulls replaced by one constant per column; id is not mapped and stays null.
WITH r AS (SELECT DISTINCT ON (source, row_no) * FROM raw_listings)
SELECT source, row_no, id,
  coalesce(color, '') AS color, coalesce(gender, '') AS gender, coalesce(height, '') AS height,
  coalesce(description, '') AS description, coalesce(temperament, 11) AS temperament,
  coalesce(warmblood, false) AS warmblood, coalesce(registered, false) AS registered,
  coalesce(for_sale, true) AS for_sale, coalesce(for_lease, false) AS for_lease
FROM r
