-- uses: load_customers, load_products, load_stores, load_employees
-- Master rows whose update_date is exactly 2024-07-01.
SELECT 'customers' AS table_name, customer_id AS row_id, update_date FROM load_customers
WHERE update_date = DATE '2024-07-01'
UNION ALL
SELECT 'products', product_id, update_date FROM load_products WHERE update_date = DATE '2024-07-01'
UNION ALL
SELECT 'stores', store_id, update_date FROM load_stores WHERE update_date = DATE '2024-07-01'
UNION ALL
SELECT 'employees', employee_id, update_date FROM load_employees WHERE update_date = DATE '2024-07-01'
