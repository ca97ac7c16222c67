-- uses: fact_sales
-- Recency, frequency and spend of each customer, scored by the share of customers that do strictly worse.
SELECT customer_id, recency_days, invoices, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (SELECT customer_id,
             CAST(max(max(CAST(transaction_time AS DATE))) OVER () - max(CAST(transaction_time AS DATE)) AS INTEGER) AS recency_days,
             count(DISTINCT invoice_id) AS invoices,
             CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS spend
      FROM fact_sales
      WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL AND lower(trim(transaction_type)) = 'sale'
      GROUP BY customer_id)
