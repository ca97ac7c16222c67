-- Rows missing each required value, per feed.
SELECT 'store_feed' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows FROM store_feed
UNION ALL SELECT 'staff_feed', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM staff_feed
UNION ALL SELECT 'staff_feed', 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM staff_feed
UNION ALL SELECT 'staff_feed', 'name', count(*) FILTER (WHERE name IS NULL) FROM staff_feed
UNION ALL SELECT 'shopper_feed', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shopper_feed
UNION ALL SELECT 'shopper_feed', 'name', count(*) FILTER (WHERE name IS NULL) FROM shopper_feed
UNION ALL SELECT 'product_feed', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM product_feed
UNION ALL SELECT 'txn_feed', 'invoice_id', count(*) FILTER (WHERE invoice_id IS NULL) FROM txn_feed
UNION ALL SELECT 'txn_feed', 'line', count(*) FILTER (WHERE line IS NULL) FROM txn_feed
