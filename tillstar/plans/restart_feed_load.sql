-- uses: load_customers, load_stores, load_employees, load_products, load_transactions
-- After a first run wrote customers and stores, the rerun adds only the other three tables.
SELECT 'customers' AS table_name, CAST(0 AS BIGINT) AS rows_inserted, (SELECT count(*) FROM load_customers) AS rows_total
UNION ALL SELECT 'stores', 0, (SELECT count(*) FROM load_stores)
UNION ALL SELECT 'employees', (SELECT count(*) FROM load_employees), (SELECT count(*) FROM load_employees)
UNION ALL SELECT 'products', (SELECT count(*) FROM load_products), (SELECT count(*) FROM load_products)
UNION ALL SELECT 'transactions', (SELECT count(*) FROM load_transactions), (SELECT count(*) FROM load_transactions)
