-- uses: fact_sales
-- Each return line with the latest earlier sale of the same product to the same customer.
SELECT r.invoice_id, r.line_id, r.customer_id, r.product_id, s.invoice_id AS sale_invoice_id, s.line_id AS sale_line_id,
       CAST(CAST(r.transaction_time AS DATE) - CAST(s.transaction_time AS DATE) AS INTEGER) AS days_after
FROM fact_sales r
LEFT JOIN fact_sales s
  ON s.customer_id = r.customer_id AND s.product_id = r.product_id AND s.transaction_time < r.transaction_time
 AND lower(trim(s.transaction_type)) = 'sale'
WHERE lower(trim(r.transaction_type)) = 'return'
QUALIFY row_number() OVER (PARTITION BY r.invoice_id, r.line_id
                           ORDER BY s.transaction_time DESC NULLS LAST, s.invoice_id DESC, s.line_id DESC) = 1
