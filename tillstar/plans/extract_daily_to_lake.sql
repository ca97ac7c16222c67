-- uses: load_customers, load_stores, load_employees, load_products, extract_transactions_day
-- Rows written for the 2024-07-01 delta: masters updated that day, transactions made that day.
SELECT 'customers' AS table_name, (SELECT count(*) FROM load_customers WHERE update_date = DATE '2024-07-01') AS row_count
UNION ALL SELECT 'stores', (SELECT count(*) FROM load_stores WHERE update_date = DATE '2024-07-01')
UNION ALL SELECT 'employees', (SELECT count(*) FROM load_employees WHERE update_date = DATE '2024-07-01')
UNION ALL SELECT 'products', (SELECT count(*) FROM load_products WHERE update_date = DATE '2024-07-01')
UNION ALL SELECT 'transactions', (SELECT count(*) FROM extract_transactions_day)
