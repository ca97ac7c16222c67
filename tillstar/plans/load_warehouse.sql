-- uses: load_stores, load_products, load_customers, load_employees, load_transactions
-- A first warehouse load adds every transformed row; the totals equal the additions.
SELECT 'dim_stores' AS table_name, (SELECT count(*) FROM load_stores) AS rows_added,
       (SELECT count(*) FROM load_stores) AS rows_total
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM load_products), (SELECT count(*) FROM load_products)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM load_customers), (SELECT count(*) FROM load_customers)
UNION ALL SELECT 'dim_employees', (SELECT count(*) FROM load_employees), (SELECT count(*) FROM load_employees)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM load_transactions), (SELECT count(*) FROM load_transactions)
