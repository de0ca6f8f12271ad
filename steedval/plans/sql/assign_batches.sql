-- Each source's ascending distinct ids cut into batches of 1,000 from batch 0.
WITH p AS (SELECT DISTINCT source, ad_id FROM seen_ads),
r AS (SELECT source, ad_id, row_number() OVER (PARTITION BY source ORDER BY ad_id) - 1 AS r FROM p)
SELECT source, ad_id, CAST(floor(r / 1000) AS INTEGER) AS batch, CAST(r % 1000 AS INTEGER) AS position FROM r
