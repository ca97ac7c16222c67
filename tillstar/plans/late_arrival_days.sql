-- Sale days that received rows in files dated after the sale day.
WITH rows AS (
  SELECT CAST(transaction_time AS DATE) AS sale_date, feed_file,
         try_strptime(regexp_extract(feed_file, '(\d{8})', 1), '%Y%m%d')::DATE AS arrival
  FROM txn_feed
  WHERE transaction_time IS NOT NULL
)
SELECT l.sale_date, l.late_rows, l.late_files, a.last_arrival
FROM (
  SELECT sale_date, count(*) AS late_rows, count(DISTINCT feed_file) AS late_files
  FROM rows WHERE arrival > sale_date GROUP BY sale_date
) l
JOIN (SELECT sale_date, max(arrival) AS last_arrival FROM rows GROUP BY sale_date) a USING (sale_date)
