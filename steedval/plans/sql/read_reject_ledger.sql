-- Ledger lines classified as ids, messages or blanks after trimming spaces, tabs and line ends.
WITH t AS (SELECT source, batch, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM reject_lines),
k AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]+') THEN 'id' WHEN t = '' THEN 'blank' ELSE 'message' END AS kind FROM t)
SELECT source, batch, line_no, kind,
  CASE WHEN kind = 'id' THEN TRY_CAST(t AS BIGINT) END AS ad_id,
  CASE WHEN kind = 'message' THEN t END AS message
FROM k
