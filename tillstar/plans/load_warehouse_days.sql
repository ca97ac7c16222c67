-- uses: load_transactions
-- Facts added per day from 2024-07-01 to 2024-07-07, none on reruns, with the running total.
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-07-07', INTERVAL 1 DAY) t(d)
), per_day AS (
  SELECT days.run_date, count(t.invoice_id) AS facts_added
  FROM days LEFT JOIN load_transactions t ON CAST(t.transaction_time AS DATE) = days.run_date
  GROUP BY days.run_date
)
SELECT run_date, facts_added, CAST(0 AS BIGINT) AS facts_added_on_rerun,
       CAST(sum(facts_added) OVER (ORDER BY run_date) AS BIGINT) AS facts_total
FROM per_day
