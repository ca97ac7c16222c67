-- uses: transactions_survivors, load_customers
-- Sales lines loaded when only customers are stored: any store, employee or product reference rejects.
SELECT invoice_id, line FROM transactions_survivors
WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM load_customers))
  AND product_id IS NULL AND store_id IS NULL AND employee_id IS NULL
