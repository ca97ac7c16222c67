-- uses: fact_sales
WITH s AS (
  SELECT customer_id, CAST(year(transaction_time) AS INTEGER) AS year,
         CAST(month(transaction_time) AS INTEGER) AS month, line_total
  FROM fact_sales
  WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL AND lower(trim(transaction_type)) = 'sale'
), firsts AS (
  SELECT customer_id, min(year * 12 + month) AS first_ym FROM s GROUP BY customer_id
), monthly AS (
  SELECT s.customer_id, s.year, s.month, sum(s.line_total) AS revenue,
         (s.year * 12 + s.month) = any_value(f.first_ym) AS is_new
  FROM s JOIN firsts f USING (customer_id)
  GROUP BY s.customer_id, s.year, s.month
)
SELECT year, month, count(*) AS buyers, count(CASE WHEN is_new THEN 1 END) AS new_buyers,
       count(CASE WHEN NOT is_new THEN 1 END) AS returning_buyers,
       CAST(coalesce(sum(CASE WHEN is_new THEN revenue END), 0) AS DECIMAL(22,2)) AS new_revenue,
       CAST(coalesce(sum(CASE WHEN NOT is_new THEN revenue END), 0) AS DECIMAL(22,2)) AS returning_revenue
FROM monthly
GROUP BY year, month
