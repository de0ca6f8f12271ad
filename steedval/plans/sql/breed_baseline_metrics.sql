-- Errors of predicting each training listing by its breed's mean log price.
WITH valid AS (
  SELECT DISTINCT ON (source, row_no) * FROM raw_listings
  WHERE id IS NOT NULL AND id >= 0 AND price IS NOT NULL AND price > 0
    AND age IS NOT NULL AND NOT isnan(age) AND age >= 0),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source, row_no) AS rn FROM valid) WHERE rn = 1),
b AS (SELECT term, min(priority) AS priority FROM vocab_terms WHERE kind = 'breed' GROUP BY term),
g AS (SELECT term, arg_min(canonical, priority) AS canonical FROM vocab_terms WHERE kind = 'gender' GROUP BY term),
m AS (SELECT breed, min(group_name) AS group_name FROM breed_group_map GROUP BY breed),
found AS (
  SELECT kept.id, arg_min(b.term, b.priority) AS found
  FROM kept JOIN b ON strpos(kept.breed_text, b.term) > 0 GROUP BY kept.id),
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
  FROM kept LEFT JOIN found ON kept.id = found.id LEFT JOIN g ON kept.gender = g.term),
train AS (
  SELECT canon.id, canon.source, canon.row_no, canon.age, canon.gender_canonical AS gender, canon.inches_raw AS inches,
    canon.color, canon.breed_canonical AS breed, coalesce(m.group_name, 'Other') AS breed_group, canon.price,
    log10(canon.price) AS log_price, canon.skills, canon.description
  FROM canon LEFT JOIN m ON canon.breed_canonical = m.breed
  WHERE canon.age > 0 AND canon.price BETWEEN 1000 AND 100000 AND canon.inches_raw > 50
    AND canon.gender_canonical <> '' AND canon.breed_canonical <> 'Unknown'),
p AS (SELECT train.*, avg(log_price) OVER (PARTITION BY breed) AS pred FROM train),
e AS (SELECT *, pow(10, pred) AS q, avg(log_price) OVER () AS ybar FROM p)
SELECT count(*) AS n_rows, sqrt(avg((q - price) * (q - price))) AS rmse,
  quantile_cont(abs(q - price), 0.5) AS median_abs_error,
  quantile_cont(abs(q - price) / price, 0.5) AS median_rel_error,
  1 - sum((log_price - pred) * (log_price - pred)) / sum((log_price - ybar) * (log_price - ybar)) AS r2_log
FROM e
