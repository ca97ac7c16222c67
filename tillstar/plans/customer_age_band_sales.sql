-- uses: fact_sales, dim_customers
-- Yearly sale revenue and buyers by the customer's age band on the sale date.
SELECT year, band, count(DISTINCT customer_id) AS buyers, count(*) AS lines,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
FROM (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, f.customer_id, f.line_total,
         CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24'
              WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
              WHEN age < 65 THEN '55-64' ELSE '65+' END AS band
  FROM (
    SELECT f.*, CASE WHEN f.customer_id IS NULL THEN NULL ELSE
             year(CAST(f.transaction_time AS DATE)) - year(c.date_of_birth)
             - CASE WHEN month(CAST(f.transaction_time AS DATE)) < month(c.date_of_birth)
                      OR (month(CAST(f.transaction_time AS DATE)) = month(c.date_of_birth)
                          AND day(CAST(f.transaction_time AS DATE)) < day(c.date_of_birth))
                    THEN 1 ELSE 0 END END AS age
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
    WHERE f.transaction_time IS NOT NULL AND lower(trim(f.transaction_type)) = 'sale'
  ) f
) banded
GROUP BY year, band
