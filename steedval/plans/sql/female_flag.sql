-- 1 when gender contains Mare or Filly (case-sensitive), else 0.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, gender FROM raw_listings)
SELECT source, row_no, gender,
  CASE WHEN strpos(gender, 'Mare') > 0 OR strpos(gender, 'Filly') > 0 THEN 1 ELSE 0 END AS female
FROM r
