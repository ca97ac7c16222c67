-- uses: daily_store_sales
WITH y AS (
  SELECT store_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
  FROM daily_store_sales GROUP BY 1, 2
)
SELECT y.store_id, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(y.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM y LEFT JOIN y p ON p.store_id IS NOT DISTINCT FROM y.store_id AND p.year = y.year - 1
