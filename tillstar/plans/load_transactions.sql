-- uses: transactions_survivors, load_customers, load_products, load_stores, load_employees
-- Sales lines that pass the row rules, one per (invoice_id, line): earliest file, then smallest
-- values; a survivor with a non-null reference missing from its parent table is rejected.
SELECT invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, transaction_time, discount, line_total, store_id, employee_id, sku, transaction_type, payment_method, invoice_total
FROM transactions_survivors
WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM load_customers))
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM load_products))
  AND (store_id IS NULL OR store_id IN (SELECT store_id FROM load_stores))
  AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM load_employees))
