-- Seen set grown by listed ids: stored rows keep their earliest row; new ids take their first listing.
WITH l AS (SELECT page_id, crawl_id, source, page_no, fetched_at, regexp_extract_all(html, '(?is)<input\b[^>]*>') AS tags FROM result_pages),
t AS (SELECT page_id, crawl_id, source, page_no, fetched_at, unnest(tags) AS tag, generate_subscripts(tags, 1) AS idx FROM l),
a AS (SELECT *, CASE WHEN regexp_matches(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))') THEN regexp_extract(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1) || regexp_extract(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2) || regexp_extract(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3) END AS name, CASE WHEN regexp_matches(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))') THEN regexp_extract(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1) || regexp_extract(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2) || regexp_extract(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3) END AS value FROM t),
ids AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY idx) - 1 AS INTEGER) AS position,
    crawl_id, source, page_no, fetched_at, TRY_CAST(value AS BIGINT) AS ad_id
  FROM a WHERE name = 'form_horse_id' AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL),
first AS (
  SELECT ad_id, arg_min(source, (fetched_at, source, page_id)) AS source, min(fetched_at) AS first_seen_at
  FROM ids GROUP BY ad_id),
stored AS (SELECT ad_id, arg_min(source, (seen_at, source)) AS source, min(seen_at) AS seen_at FROM seen_ads GROUP BY ad_id)
SELECT ad_id, source, CAST(seen_at AS TIMESTAMP) AS seen_at FROM stored
UNION ALL
SELECT ad_id, source, CAST(first_seen_at AS TIMESTAMP) FROM first WHERE ad_id NOT IN (SELECT ad_id FROM stored)
