-- uses: fact_sales, dim_date
-- Fact dates the calendar does not cover, and one row for facts without a date.
SELECT date_id, count(*) AS fact_rows
FROM fact_sales
WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)
GROUP BY date_id
