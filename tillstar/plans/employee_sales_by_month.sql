-- uses: fact_sales, dim_employees_history
-- Monthly sale revenue per employee version valid on the sale date.
SELECT h.employee_key, CAST(year(f.transaction_time) AS INTEGER) AS year,
       CAST(month(f.transaction_time) AS INTEGER) AS month, h.employee_id, h.store_id,
       count(*) AS lines, CAST(sum(f.line_total) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f
JOIN dim_employees_history h
  ON f.employee_id = h.employee_id AND h.start_date <= CAST(f.transaction_time AS DATE)
 AND (h.end_date IS NULL OR h.end_date > CAST(f.transaction_time AS DATE))
WHERE f.transaction_time IS NOT NULL AND lower(trim(f.transaction_type)) = 'sale'
GROUP BY 1, 2, 3, 4, 5
