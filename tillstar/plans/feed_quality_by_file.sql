-- Profile of each sales-line feed file.
WITH t AS (
  SELECT *,
         (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper_feed WHERE customer_id IS NOT NULL))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL))
      OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_feed WHERE store_id IS NOT NULL))
      OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_feed WHERE employee_id IS NOT NULL))
         AS unknown_ref,
         coalesce(length(rtrim(invoice_id)) > 50, FALSE) OR coalesce(length(rtrim(color)) > 50, FALSE)
         OR coalesce(length(rtrim(transaction_type)) > 50, FALSE) OR coalesce(length(rtrim(payment_method)) > 50, FALSE)
         OR coalesce(length(rtrim(size)) > 10, FALSE) OR coalesce(length(rtrim(sku)) > 100, FALSE) AS long_any,
         coalesce(CAST(transaction_time AS DATE) < try_strptime(regexp_extract(feed_file, '(\d{8})', 1), '%Y%m%d')::DATE,
                  FALSE) AS late
  FROM txn_feed
), per_key_file AS (
  SELECT invoice_id, line, feed_file, count(*) AS n,
         row_number() OVER (PARTITION BY invoice_id, line ORDER BY feed_file) AS file_rank
  FROM txn_feed GROUP BY invoice_id, line, feed_file
), key_rep AS (
  SELECT feed_file, sum(CASE WHEN file_rank = 1 THEN n - 1 ELSE n END) AS key_repeats
  FROM per_key_file GROUP BY feed_file
), dist AS (
  SELECT feed_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM txn_feed) d GROUP BY feed_file
)
SELECT t.feed_file, count(*) AS rows, count(*) - any_value(dist.distinct_rows) AS exact_repeats,
       CAST(any_value(key_rep.key_repeats) AS BIGINT) AS key_repeats,
       count(*) FILTER (WHERE invoice_id IS NULL OR line IS NULL) AS null_keys,
       count(*) FILTER (WHERE long_any) AS too_long,
       count(*) FILTER (WHERE unknown_ref) AS unknown_refs,
       count(*) FILTER (WHERE late) AS late_rows
FROM t JOIN dist USING (feed_file) JOIN key_rep USING (feed_file)
GROUP BY t.feed_file
