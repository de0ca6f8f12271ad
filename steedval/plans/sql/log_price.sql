-- log10 of every positive price and ten to that power.
WITH r AS (SELECT DISTINCT ON (source, row_no) source, row_no, price FROM raw_listings)
SELECT source, row_no, price, log10(price) AS log_price, pow(10, log10(price)) AS price_back
FROM r WHERE price > 0
