-- uses: load_stores, load_products, load_customers, load_employees, load_transactions
-- A skip-existing rerun adds nothing; the totals stay those of the first load.
SELECT 'dim_stores' AS table_name, CAST(0 AS BIGINT) AS rows_added, (SELECT count(*) FROM load_stores) AS rows_total
UNION ALL SELECT 'dim_products', 0, (SELECT count(*) FROM load_products)
UNION ALL SELECT 'dim_customers', 0, (SELECT count(*) FROM load_customers)
UNION ALL SELECT 'dim_employees', 0, (SELECT count(*) FROM load_employees)
UNION ALL SELECT 'fact_sales', 0, (SELECT count(*) FROM load_transactions)
