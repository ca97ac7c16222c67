-- uses: fact_sales
-- Daily sales per store: invoices, lines, units and revenue of sales, and the returned amount.
SELECT store_id, CAST(transaction_time AS DATE) AS sale_date,
       count(DISTINCT CASE WHEN lower(trim(transaction_type)) = 'sale' THEN invoice_id END) AS invoices,
       count(CASE WHEN lower(trim(transaction_type)) = 'sale' THEN 1 END) AS lines,
       CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'sale' THEN quantity END), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'sale' THEN line_total END), 0)
            AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'return' THEN line_total END), 0)
            AS DECIMAL(22,2)) AS returned
FROM fact_sales
WHERE transaction_time IS NOT NULL AND lower(trim(transaction_type)) IN ('sale', 'return')
GROUP BY store_id, CAST(transaction_time AS DATE)
