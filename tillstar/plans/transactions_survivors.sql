-- Rows of the transactions feed that pass the row rules, one per key: the earliest file wins,
-- then the smallest values column by column (nulls last). Keeps feed_file.
SELECT invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, transaction_time, discount, line_total, store_id, employee_id, sku, transaction_type, payment_method, invoice_total, feed_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY invoice_id, line
           ORDER BY feed_file, customer_id NULLS LAST, product_id NULLS LAST, size NULLS LAST,
                    color NULLS LAST, unit_price NULLS LAST, quantity NULLS LAST,
                    transaction_time NULLS LAST, discount NULLS LAST, line_total NULLS LAST,
                    store_id NULLS LAST, employee_id NULLS LAST, sku NULLS LAST,
                    transaction_type NULLS LAST, payment_method NULLS LAST, invoice_total NULLS LAST) AS rn
  FROM (
    SELECT CASE WHEN length(invoice_id) > 50 THEN rtrim(invoice_id) ELSE invoice_id END AS invoice_id,
           line, customer_id, product_id,
           CASE WHEN length(size) > 10 THEN rtrim(size) ELSE size END AS size,
           CASE WHEN length(color) > 50 THEN rtrim(color) ELSE color END AS color,
           unit_price, quantity, transaction_time, discount, line_total, store_id, employee_id,
           CASE WHEN length(sku) > 100 THEN rtrim(sku) ELSE sku END AS sku,
           CASE WHEN length(transaction_type) > 50 THEN rtrim(transaction_type) ELSE transaction_type END
             AS transaction_type,
           CASE WHEN length(payment_method) > 50 THEN rtrim(payment_method) ELSE payment_method END
             AS payment_method,
           invoice_total, feed_file
    FROM txn_feed
  ) conformed
  WHERE invoice_id IS NOT NULL AND line IS NOT NULL
    AND length(rtrim(invoice_id)) <= 50
    AND coalesce(length(rtrim(size)), 0) <= 10
    AND coalesce(length(rtrim(color)), 0) <= 50
    AND coalesce(length(rtrim(sku)), 0) <= 100
    AND coalesce(length(rtrim(transaction_type)), 0) <= 50
    AND coalesce(length(rtrim(payment_method)), 0) <= 50
) ranked
WHERE rn = 1
