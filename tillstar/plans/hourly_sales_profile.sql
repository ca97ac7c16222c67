-- uses: fact_sales
SELECT store_id, CAST(hour(transaction_time) AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
FROM fact_sales
WHERE transaction_time IS NOT NULL AND lower(trim(transaction_type)) = 'sale'
GROUP BY 1, 2
