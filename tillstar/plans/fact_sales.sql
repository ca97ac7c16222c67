-- uses: extract_transactions
-- Sales facts from raw transaction rows: parsed time, yyyymmdd date key, zero cost and profit.
SELECT invoice_id, transaction_type, payment_method, sku, color, size, quantity, unit_price, discount,
       line_total, CAST(0 AS DECIMAL(12,2)) AS cost_amount, CAST(0 AS DECIMAL(12,2)) AS profit_amount,
       CAST(date AS TIMESTAMP) AS transaction_time, line AS line_id,
       CAST(year(CAST(date AS TIMESTAMP)) * 10000 + month(CAST(date AS TIMESTAMP)) * 100
            + day(CAST(date AS TIMESTAMP)) AS INTEGER) AS date_id,
       customer_id, store_id, product_id, employee_id
FROM extract_transactions
