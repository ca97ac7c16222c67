-- uses: fact_sales
-- The ten products with the highest sale revenue in each month; ties go to the smaller id.
SELECT year, month, rank, product_id, revenue FROM (
  SELECT year, month, product_id, revenue,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank
  FROM (
    SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
           product_id, CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
    FROM fact_sales
    WHERE transaction_time IS NOT NULL AND lower(trim(transaction_type)) = 'sale'
    GROUP BY 1, 2, 3
  ) per_product
) ranked
WHERE rank <= 10
