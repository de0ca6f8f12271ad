-- Every ad ever listed, its first and last listing, and whether complete later searches no longer show it.
WITH l AS (SELECT page_id, crawl_id, source, page_no, fetched_at, regexp_extract_all(html, '(?is)<input\b[^>]*>') AS tags FROM result_pages),
t AS (SELECT page_id, crawl_id, source, page_no, fetched_at, unnest(tags) AS tag, generate_subscripts(tags, 1) AS idx FROM l),
a AS (SELECT *, CASE WHEN regexp_matches(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))') THEN regexp_extract(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1) || regexp_extract(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2) || regexp_extract(tag, '(?is)\sname\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3) END AS name, CASE WHEN regexp_matches(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))') THEN regexp_extract(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1) || regexp_extract(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2) || regexp_extract(tag, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3) END AS value FROM t),
ids AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY idx) - 1 AS INTEGER) AS position,
    crawl_id, source, page_no, fetched_at, TRY_CAST(value AS BIGINT) AS ad_id
  FROM a WHERE name = 'form_horse_id' AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL),
f AS (SELECT page_id, unnest(regexp_extract_all(html, '(?is)<form\b.*?</form\s*>')) AS form FROM result_pages),
fa AS (SELECT page_id, regexp_extract(form, '(?is)^<form\b[^>]*>') AS open_tag,
         regexp_extract_all(form, '(?is)<input\b[^>]*>') AS inputs FROM f),
fv AS (SELECT page_id, CASE WHEN regexp_matches(open_tag, '(?is)\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))') THEN regexp_extract(open_tag, '(?is)\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1) || regexp_extract(open_tag, '(?is)\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2) || regexp_extract(open_tag, '(?is)\saction\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3) END AS action,
         list_transform(inputs, lambda i: CASE WHEN regexp_matches(i, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))') THEN regexp_extract(i, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 1) || regexp_extract(i, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 2) || regexp_extract(i, '(?is)\svalue\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>"'']+))', 3) END) AS vals FROM fa),
pager AS (
  SELECT page_id, bool_or(action = 'https://listings.example/show_list_pages.php'
    AND len(list_filter(vals, lambda v: v IS NOT NULL AND strpos(replace(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&'), 'Next') > 0)) > 0) AS has_next
  FROM fv GROUP BY page_id),
p AS (SELECT r.crawl_id, r.source, r.page_no, coalesce(pager.has_next, false) AS has_next
      FROM result_pages r LEFT JOIN pager USING (page_id)),
runs AS (SELECT crawl_id, source, count(*) AS pages, max(page_no) AS last_page_no FROM p GROUP BY crawl_id, source),
lastp AS (SELECT p.crawl_id, p.source, bool_or(p.has_next) AS last_has_next FROM p JOIN runs USING (crawl_id, source)
          WHERE p.page_no = runs.last_page_no GROUP BY p.crawl_id, p.source),
began AS (SELECT crawl_id, source, min(fetched_at) AS began_at FROM result_pages GROUP BY crawl_id, source),
searched AS (
  SELECT began.source, began.began_at FROM began JOIN lastp USING (crawl_id, source) WHERE NOT lastp.last_has_next),
listed AS (SELECT ad_id, source, min(fetched_at) AS first_at, max(fetched_at) AS last_at FROM ids GROUP BY ad_id, source)
SELECT ad_id, CAST(min(first_at) AS TIMESTAMP) AS first_listed_at, CAST(max(last_at) AS TIMESTAMP) AS last_listed_at,
  bool_and(EXISTS (SELECT 1 FROM searched s WHERE s.source = listed.source AND s.began_at > listed.last_at)) AS gone
FROM listed GROUP BY ad_id
