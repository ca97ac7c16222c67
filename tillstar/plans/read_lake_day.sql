-- uses: load_customers, load_stores, load_employees, load_products, load_transactions
-- The written run date reads back whole; the next date has no folders and is skipped.
SELECT DATE '2026-01-02' AS run_date, 'customers' AS table_name, (SELECT count(*) FROM load_customers) AS row_count,
       FALSE AS skipped
UNION ALL SELECT DATE '2026-01-02', 'stores', (SELECT count(*) FROM load_stores), FALSE
UNION ALL SELECT DATE '2026-01-02', 'employees', (SELECT count(*) FROM load_employees), FALSE
UNION ALL SELECT DATE '2026-01-02', 'products', (SELECT count(*) FROM load_products), FALSE
UNION ALL SELECT DATE '2026-01-02', 'transactions', (SELECT count(*) FROM load_transactions), FALSE
UNION ALL SELECT DATE '2026-01-03', 'customers', CAST(NULL AS BIGINT), TRUE
UNION ALL SELECT DATE '2026-01-03', 'stores', NULL, TRUE
UNION ALL SELECT DATE '2026-01-03', 'employees', NULL, TRUE
UNION ALL SELECT DATE '2026-01-03', 'products', NULL, TRUE
UNION ALL SELECT DATE '2026-01-03', 'transactions', NULL, TRUE
