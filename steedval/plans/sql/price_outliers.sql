-- Rows with an id, marked when priced above 100,000 or below 0; null price is not an outlier.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, id, price FROM raw_listings WHERE id IS NOT NULL)
SELECT source, row_no, id, price, coalesce(price > 100000 OR price < 0, false) AS outlier FROM r
