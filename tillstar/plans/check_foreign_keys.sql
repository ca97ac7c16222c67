-- References to stores, employees, customers or products that no parent feed row has.
SELECT 'staff_feed' AS table_name, 'store_id' AS column_name, store_id AS missing_id, count(*) AS rows
FROM staff_feed WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_feed WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'txn_feed', 'customer_id', customer_id, count(*) FROM txn_feed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper_feed WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'txn_feed', 'product_id', product_id, count(*) FROM txn_feed
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'txn_feed', 'store_id', store_id, count(*) FROM txn_feed
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_feed WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'txn_feed', 'employee_id', employee_id, count(*) FROM txn_feed
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_feed WHERE employee_id IS NOT NULL)
GROUP BY employee_id
