-- uses: employees_survivors, transactions_survivors, stores_survivors, customers_survivors, products_survivors
-- Rule violations over all five feeds: row rules on every feed row, references on key survivors.
SELECT * FROM (
SELECT 'stores' AS table_name, 'not_null' AS rule, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM store_feed
UNION ALL
SELECT 'stores', 'too_long', 'country', count(*) FILTER (WHERE length(rtrim(country)) > 100) FROM store_feed
UNION ALL
SELECT 'stores', 'too_long', 'city', count(*) FILTER (WHERE length(rtrim(city)) > 100) FROM store_feed
UNION ALL
SELECT 'stores', 'too_long', 'store_name', count(*) FILTER (WHERE length(rtrim(store_name)) > 255) FROM store_feed
UNION ALL
SELECT 'stores', 'too_long', 'zip_code', count(*) FILTER (WHERE length(rtrim(zip_code)) > 20) FROM store_feed
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL) AS violations FROM staff_feed
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM staff_feed
UNION ALL
SELECT 'employees' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM staff_feed
UNION ALL
SELECT 'employees', 'too_long', 'name', count(*) FILTER (WHERE length(rtrim(name)) > 255) FROM staff_feed
UNION ALL
SELECT 'employees', 'too_long', 'position', count(*) FILTER (WHERE length(rtrim(position)) > 100) FROM staff_feed
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM shopper_feed
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM shopper_feed
UNION ALL
SELECT 'customers', 'too_long', 'name', count(*) FILTER (WHERE length(rtrim(name)) > 255) FROM shopper_feed
UNION ALL
SELECT 'customers', 'too_long', 'email', count(*) FILTER (WHERE length(rtrim(email)) > 255) FROM shopper_feed
UNION ALL
SELECT 'customers', 'too_long', 'telephone', count(*) FILTER (WHERE length(rtrim(telephone)) > 50) FROM shopper_feed
UNION ALL
SELECT 'customers', 'too_long', 'city', count(*) FILTER (WHERE length(rtrim(city)) > 100) FROM shopper_feed
UNION ALL
SELECT 'customers', 'too_long', 'country', count(*) FILTER (WHERE length(rtrim(country)) > 100) FROM shopper_feed
UNION ALL
SELECT 'customers', 'too_long', 'gender', count(*) FILTER (WHERE length(rtrim(gender)) > 1) FROM shopper_feed
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM product_feed
UNION ALL
SELECT 'products', 'too_long', 'category', count(*) FILTER (WHERE length(rtrim(category)) > 100) FROM product_feed
UNION ALL
SELECT 'products', 'too_long', 'sub_category', count(*) FILTER (WHERE length(rtrim(sub_category)) > 100) FROM product_feed
UNION ALL
SELECT 'products', 'too_long', 'description_en', count(*) FILTER (WHERE length(rtrim(description_en)) > 500) FROM product_feed
UNION ALL
SELECT 'products', 'too_long', 'color', count(*) FILTER (WHERE length(rtrim(color)) > 100) FROM product_feed
UNION ALL
SELECT 'products', 'too_long', 'sizes', count(*) FILTER (WHERE length(rtrim(sizes)) > 100) FROM product_feed
UNION ALL
SELECT 'transactions' AS table_name, 'not_null' AS rule, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS violations FROM txn_feed
UNION ALL
SELECT 'transactions' AS table_name, 'not_null' AS rule, 'line' AS column_name, count(*) FILTER (WHERE line IS NULL) AS violations FROM txn_feed
UNION ALL
SELECT 'transactions', 'too_long', 'invoice_id', count(*) FILTER (WHERE length(rtrim(invoice_id)) > 50) FROM txn_feed
UNION ALL
SELECT 'transactions', 'too_long', 'size', count(*) FILTER (WHERE length(rtrim(size)) > 10) FROM txn_feed
UNION ALL
SELECT 'transactions', 'too_long', 'color', count(*) FILTER (WHERE length(rtrim(color)) > 50) FROM txn_feed
UNION ALL
SELECT 'transactions', 'too_long', 'sku', count(*) FILTER (WHERE length(rtrim(sku)) > 100) FROM txn_feed
UNION ALL
SELECT 'transactions', 'too_long', 'transaction_type', count(*) FILTER (WHERE length(rtrim(transaction_type)) > 50) FROM txn_feed
UNION ALL
SELECT 'transactions', 'too_long', 'payment_method', count(*) FILTER (WHERE length(rtrim(payment_method)) > 50) FROM txn_feed
UNION ALL
SELECT 'employees', 'foreign_key', 'store_id', count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores_survivors)) FROM employees_survivors
UNION ALL
SELECT 'transactions', 'foreign_key', 'customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_survivors)) FROM transactions_survivors
UNION ALL
SELECT 'transactions', 'foreign_key', 'product_id', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_survivors)) FROM transactions_survivors
UNION ALL
SELECT 'transactions', 'foreign_key', 'store_id', count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores_survivors)) FROM transactions_survivors
UNION ALL
SELECT 'transactions', 'foreign_key', 'employee_id', count(*) FILTER (WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees_survivors)) FROM transactions_survivors
) v WHERE violations > 0
