-- uses: daily_store_sales
SELECT store_id, sale_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS year_to_date
FROM daily_store_sales
