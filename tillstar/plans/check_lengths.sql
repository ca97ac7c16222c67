-- Text values longer than their column limit once trailing spaces go, per feed column.
SELECT 'store_feed' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE length(rtrim(country)) > 100) AS too_long_rows, CAST(max(length(rtrim(country))) AS INTEGER) AS max_length FROM store_feed
UNION ALL
SELECT 'store_feed' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE length(rtrim(city)) > 100) AS too_long_rows, CAST(max(length(rtrim(city))) AS INTEGER) AS max_length FROM store_feed
UNION ALL
SELECT 'store_feed' AS table_name, 'store_name' AS column_name, count(*) FILTER (WHERE length(rtrim(store_name)) > 255) AS too_long_rows, CAST(max(length(rtrim(store_name))) AS INTEGER) AS max_length FROM store_feed
UNION ALL
SELECT 'store_feed' AS table_name, 'zip_code' AS column_name, count(*) FILTER (WHERE length(rtrim(zip_code)) > 20) AS too_long_rows, CAST(max(length(rtrim(zip_code))) AS INTEGER) AS max_length FROM store_feed
UNION ALL
SELECT 'staff_feed' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE length(rtrim(name)) > 255) AS too_long_rows, CAST(max(length(rtrim(name))) AS INTEGER) AS max_length FROM staff_feed
UNION ALL
SELECT 'staff_feed' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE length(rtrim(position)) > 100) AS too_long_rows, CAST(max(length(rtrim(position))) AS INTEGER) AS max_length FROM staff_feed
UNION ALL
SELECT 'shopper_feed' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE length(rtrim(name)) > 255) AS too_long_rows, CAST(max(length(rtrim(name))) AS INTEGER) AS max_length FROM shopper_feed
UNION ALL
SELECT 'shopper_feed' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE length(rtrim(email)) > 255) AS too_long_rows, CAST(max(length(rtrim(email))) AS INTEGER) AS max_length FROM shopper_feed
UNION ALL
SELECT 'shopper_feed' AS table_name, 'telephone' AS column_name, count(*) FILTER (WHERE length(rtrim(telephone)) > 50) AS too_long_rows, CAST(max(length(rtrim(telephone))) AS INTEGER) AS max_length FROM shopper_feed
UNION ALL
SELECT 'shopper_feed' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE length(rtrim(city)) > 100) AS too_long_rows, CAST(max(length(rtrim(city))) AS INTEGER) AS max_length FROM shopper_feed
UNION ALL
SELECT 'shopper_feed' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE length(rtrim(country)) > 100) AS too_long_rows, CAST(max(length(rtrim(country))) AS INTEGER) AS max_length FROM shopper_feed
UNION ALL
SELECT 'shopper_feed' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE length(rtrim(gender)) > 1) AS too_long_rows, CAST(max(length(rtrim(gender))) AS INTEGER) AS max_length FROM shopper_feed
UNION ALL
SELECT 'product_feed' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE length(rtrim(category)) > 100) AS too_long_rows, CAST(max(length(rtrim(category))) AS INTEGER) AS max_length FROM product_feed
UNION ALL
SELECT 'product_feed' AS table_name, 'sub_category' AS column_name, count(*) FILTER (WHERE length(rtrim(sub_category)) > 100) AS too_long_rows, CAST(max(length(rtrim(sub_category))) AS INTEGER) AS max_length FROM product_feed
UNION ALL
SELECT 'product_feed' AS table_name, 'description_en' AS column_name, count(*) FILTER (WHERE length(rtrim(description_en)) > 500) AS too_long_rows, CAST(max(length(rtrim(description_en))) AS INTEGER) AS max_length FROM product_feed
UNION ALL
SELECT 'product_feed' AS table_name, 'color' AS column_name, count(*) FILTER (WHERE length(rtrim(color)) > 100) AS too_long_rows, CAST(max(length(rtrim(color))) AS INTEGER) AS max_length FROM product_feed
UNION ALL
SELECT 'product_feed' AS table_name, 'sizes' AS column_name, count(*) FILTER (WHERE length(rtrim(sizes)) > 100) AS too_long_rows, CAST(max(length(rtrim(sizes))) AS INTEGER) AS max_length FROM product_feed
UNION ALL
SELECT 'txn_feed' AS table_name, 'invoice_id' AS column_name, count(*) FILTER (WHERE length(rtrim(invoice_id)) > 50) AS too_long_rows, CAST(max(length(rtrim(invoice_id))) AS INTEGER) AS max_length FROM txn_feed
UNION ALL
SELECT 'txn_feed' AS table_name, 'size' AS column_name, count(*) FILTER (WHERE length(rtrim(size)) > 10) AS too_long_rows, CAST(max(length(rtrim(size))) AS INTEGER) AS max_length FROM txn_feed
UNION ALL
SELECT 'txn_feed' AS table_name, 'color' AS column_name, count(*) FILTER (WHERE length(rtrim(color)) > 50) AS too_long_rows, CAST(max(length(rtrim(color))) AS INTEGER) AS max_length FROM txn_feed
UNION ALL
SELECT 'txn_feed' AS table_name, 'sku' AS column_name, count(*) FILTER (WHERE length(rtrim(sku)) > 100) AS too_long_rows, CAST(max(length(rtrim(sku))) AS INTEGER) AS max_length FROM txn_feed
UNION ALL
SELECT 'txn_feed' AS table_name, 'transaction_type' AS column_name, count(*) FILTER (WHERE length(rtrim(transaction_type)) > 50) AS too_long_rows, CAST(max(length(rtrim(transaction_type))) AS INTEGER) AS max_length FROM txn_feed
UNION ALL
SELECT 'txn_feed' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE length(rtrim(payment_method)) > 50) AS too_long_rows, CAST(max(length(rtrim(payment_method))) AS INTEGER) AS max_length FROM txn_feed
