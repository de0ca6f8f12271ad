-- Ledger ids never stored in a listing batch, per source, with their first batch and line count.
WITH t AS (SELECT source, batch, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM reject_lines),
ids AS (SELECT source, batch, TRY_CAST(t AS BIGINT) AS ad_id FROM t WHERE regexp_full_match(t, '[0-9]+'))
SELECT source, ad_id, min(batch) AS first_batch, count(*) AS ledger_lines
FROM ids
WHERE ad_id NOT IN (SELECT id FROM raw_listings WHERE id IS NOT NULL)
GROUP BY source, ad_id
