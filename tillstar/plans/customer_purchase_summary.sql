-- uses: fact_sales
SELECT customer_id, count(DISTINCT invoice_id) AS invoices, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(22,2)) AS spend,
       min(transaction_time) AS first_purchase, max(transaction_time) AS last_purchase
FROM fact_sales
WHERE customer_id IS NOT NULL AND lower(trim(transaction_type)) = 'sale'
GROUP BY customer_id
