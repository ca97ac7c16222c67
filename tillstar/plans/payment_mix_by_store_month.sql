-- uses: fact_sales
SELECT store_id, CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       lower(trim(payment_method)) AS payment_method, count(DISTINCT invoice_id) AS invoices,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
FROM fact_sales
WHERE transaction_time IS NOT NULL AND lower(trim(transaction_type)) = 'sale'
GROUP BY 1, 2, 3, 4
