-- The clean table: valid rows with canonical categories, inches, log price, flat skills and lower-cased text.
WITH valid AS (
  SELECT DISTINCT ON (source, row_no) * FROM raw_listings
  WHERE id IS NOT NULL AND id >= 0 AND price IS NOT NULL AND price > 0
    AND age IS NOT NULL AND NOT isnan(age) AND age >= 0),
kept AS (SELECT * FROM valid),
b AS (SELECT term, min(priority) AS priority FROM vocab_terms WHERE kind = 'breed' GROUP BY term),
g AS (SELECT term, arg_min(canonical, priority) AS canonical FROM vocab_terms WHERE kind = 'gender' GROUP BY term),
m AS (SELECT breed, min(group_name) AS group_name FROM breed_group_map GROUP BY breed),
found AS (
  SELECT kept.source, kept.row_no, arg_min(b.term, b.priority) AS found
  FROM kept JOIN b ON strpos(kept.breed_text, b.term) > 0 GROUP BY kept.source, kept.row_no),
canon AS (
  SELECT kept.*,
    CASE WHEN kept.breed IN (SELECT term FROM b) THEN kept.breed ELSE coalesce(found.found, 'Unknown') END AS breed_canonical,
    coalesce(g.canonical, '') AS gender_canonical,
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
    END AS inches_raw
  FROM kept LEFT JOIN found ON kept.source = found.source AND kept.row_no = found.row_no LEFT JOIN g ON kept.gender = g.term)
SELECT canon.source, canon.row_no, canon.id, canon.breed_canonical AS breed, coalesce(m.group_name, 'Other') AS breed_group,
  canon.gender_canonical AS gender, CASE WHEN canon.inches_raw > 0 THEN canon.inches_raw END AS inches, canon.price,
  log10(canon.price) AS log_price, canon.age, canon.color, canon.zip, canon.temperament, canon.warmblood, canon.sold,
  canon.sold_here, canon.for_sale, canon.for_lease, canon.registered,
  coalesce(array_to_string(list_filter(canon.skills, lambda x: x IS NOT NULL), ', '), '') AS skills,
  lower(coalesce(canon.description, '')) AS description,
  CAST(length(lower(coalesce(canon.description, ''))) AS INTEGER) AS desc_len
FROM canon LEFT JOIN m ON canon.breed_canonical = m.breed
