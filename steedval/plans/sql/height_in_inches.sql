-- Inches from listing height text: hands as 4*H plus the first digit after the dot, or N Inches.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, height FROM raw_listings),
v AS (
  SELECT source, row_no, height,
    CASE
      WHEN strpos(height, 'hh') > 0 THEN
        CASE WHEN strpos(height, '.') > 0
              AND regexp_full_match(substr(height, strpos(height, '.') + 1, 1), '[0-9]')
              AND regexp_full_match(split_part(height, '.', 1), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
             THEN 4 * CAST(regexp_extract(split_part(height, '.', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE)
                  + CAST(substr(height, strpos(height, '.') + 1, 1) AS INTEGER)
        END
      WHEN strpos(height, 'Inch') > 0 THEN
        CASE WHEN regexp_full_match(replace(height, ' Inches', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
             THEN CAST(regexp_extract(replace(height, ' Inches', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE)
        END
    END AS inches
  FROM r)
SELECT source, row_no, height, CASE WHEN inches > 0 THEN inches END AS inches FROM v
