-- uses: fact_sales, dim_products
-- Monthly sale lines, units and revenue per merged category spelling.
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
       lower(nfc_normalize(trim(p.category))) AS category,
       count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.line_total) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE f.transaction_time IS NOT NULL AND lower(trim(f.transaction_type)) = 'sale'
GROUP BY 1, 2, 3
