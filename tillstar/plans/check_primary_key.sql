-- Keys on two or more feed rows, with the number of distinct versions (all columns but feed_file).
SELECT 'store_feed' AS table_name, CAST(store_id AS VARCHAR) AS key_text, count(*) AS rows,
       count(DISTINCT (store_id, country, city, store_name, number_of_employees, zip_code, latitude, longitude,
                       create_date, update_date, is_active)) AS versions
FROM store_feed WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) >= 2
UNION ALL
SELECT 'staff_feed', CAST(employee_id AS VARCHAR), count(*),
       count(DISTINCT (employee_id, store_id, name, position, create_date, update_date, is_active))
FROM staff_feed WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) >= 2
UNION ALL
SELECT 'shopper_feed', CAST(customer_id AS VARCHAR), count(*),
       count(DISTINCT (customer_id, name, email, telephone, city, country, gender, date_of_birth, create_date,
                       update_date))
FROM shopper_feed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'product_feed', CAST(product_id AS VARCHAR), count(*),
       count(DISTINCT (product_id, category, sub_category, description_en, color, sizes, production_cost,
                       create_date, update_date, is_active))
FROM product_feed WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'txn_feed', invoice_id || '#' || CAST(line AS VARCHAR), count(*),
       count(DISTINCT (invoice_id, line, customer_id, product_id, size, color, unit_price, quantity,
                       transaction_time, discount, line_total, store_id, employee_id, sku, transaction_type,
                       payment_method, invoice_total))
FROM txn_feed WHERE invoice_id IS NOT NULL AND line IS NOT NULL GROUP BY invoice_id, line HAVING count(*) >= 2
