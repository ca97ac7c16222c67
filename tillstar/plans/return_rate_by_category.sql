-- uses: fact_sales, dim_products
SELECT category, sale_lines, return_lines,
       CAST(return_lines AS DOUBLE) / (sale_lines + return_lines) AS return_rate
FROM (
  SELECT lower(nfc_normalize(trim(p.category))) AS category,
         count(CASE WHEN lower(trim(f.transaction_type)) = 'sale' THEN 1 END) AS sale_lines,
         count(CASE WHEN lower(trim(f.transaction_type)) = 'return' THEN 1 END) AS return_lines
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
  WHERE lower(trim(f.transaction_type)) IN ('sale', 'return')
  GROUP BY 1
) g
