-- One whole feed row per (invoice_id, line), earliest file first, then smallest values.
SELECT invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, transaction_time,
       discount, line_total, store_id, employee_id, sku, transaction_type, payment_method, invoice_total,
       feed_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY invoice_id, line
           ORDER BY feed_file, customer_id NULLS LAST, product_id NULLS LAST, size NULLS LAST,
                    color NULLS LAST, unit_price NULLS LAST, quantity NULLS LAST,
                    transaction_time NULLS LAST, discount NULLS LAST, line_total NULLS LAST,
                    store_id NULLS LAST, employee_id NULLS LAST, sku NULLS LAST,
                    transaction_type NULLS LAST, payment_method NULLS LAST, invoice_total NULLS LAST) AS rn
  FROM txn_feed
) ranked
WHERE rn = 1
