-- uses: stores_survivors, employees_survivors, customers_survivors, products_survivors, transactions_survivors, load_stores, load_customers, load_products, load_employees
-- Feed rows per file and the rows a load into empty tables takes from each file.
WITH written AS (
  SELECT 'stores' AS table_name, feed_file FROM stores_survivors
  UNION ALL SELECT 'employees', feed_file FROM employees_survivors
    WHERE store_id IN (SELECT store_id FROM load_stores)
  UNION ALL SELECT 'customers', feed_file FROM customers_survivors
  UNION ALL SELECT 'products', feed_file FROM products_survivors
  UNION ALL SELECT 'transactions', feed_file FROM transactions_survivors
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM load_customers))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM load_products))
      AND (store_id IS NULL OR store_id IN (SELECT store_id FROM load_stores))
      AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM load_employees))
), fed AS (
  SELECT 'stores' AS table_name, feed_file FROM store_feed
  UNION ALL SELECT 'employees', feed_file FROM staff_feed
  UNION ALL SELECT 'customers', feed_file FROM shopper_feed
  UNION ALL SELECT 'products', feed_file FROM product_feed
  UNION ALL SELECT 'transactions', feed_file FROM txn_feed
), rows_in AS (SELECT table_name, feed_file, count(*) AS rows_in FROM fed GROUP BY 1, 2),
   ins AS (SELECT table_name, feed_file, count(*) AS n FROM written GROUP BY 1, 2)
SELECT r.table_name, r.feed_file, r.rows_in, coalesce(i.n, 0) AS rows_inserted
FROM rows_in r LEFT JOIN ins i USING (table_name, feed_file)
