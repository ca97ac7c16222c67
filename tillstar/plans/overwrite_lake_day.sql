-- uses: load_transactions
-- 2024-07-01 ends empty after its rewrites; 2024-07-02 keeps its day's transactions.
SELECT DATE '2024-07-01' AS run_date, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT DATE '2024-07-02', count(*) FROM load_transactions
WHERE transaction_time >= TIMESTAMP '2024-07-02 00:00:00' AND transaction_time < TIMESTAMP '2024-07-03 00:00:00'
