-- uses: fact_sales, dim_products, dim_stores, dim_date
-- Units, revenue, cost and profit by year, quarter, store country and product category.
SELECT d.year, d.quarter, s.country, p.category, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(CAST(p.base_cost * f.quantity AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS cost,
       CAST(sum(CAST(f.line_total - CAST(p.base_cost * f.quantity AS DECIMAL(12,2)) AS DECIMAL(12,2)))
            AS DECIMAL(22,2)) AS profit
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_stores s ON f.store_id = s.store_id
JOIN dim_products p ON f.product_id = p.product_id
GROUP BY d.year, d.quarter, s.country, p.category
