-- uses: load_customers, requested_transactions
-- A request for transactions, an unknown name and customers loads customers, then transactions.
SELECT 1 AS load_order, 'customers' AS table_name, (SELECT count(*) FROM load_customers) AS rows_inserted
UNION ALL SELECT 2, 'transactions', (SELECT count(*) FROM requested_transactions)
