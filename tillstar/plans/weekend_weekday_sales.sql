-- uses: fact_sales, dim_date
SELECT d.year, d.is_weekend, count(DISTINCT d.date_id) AS days,
       CAST(sum(f.line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.line_total) AS DOUBLE) / count(DISTINCT d.date_id) AS revenue_per_day
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
WHERE f.transaction_time IS NOT NULL AND lower(trim(f.transaction_type)) = 'sale'
GROUP BY d.year, d.is_weekend
