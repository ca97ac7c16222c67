-- uses: employees_survivors, load_stores
-- Employees that pass the table's rules, one per employee_id (earliest file, then smallest
-- values); a survivor whose store is not a stored store is rejected.
SELECT employee_id, store_id, name, position, create_date, update_date, is_active
FROM employees_survivors
WHERE store_id IN (SELECT store_id FROM load_stores)
