-- uses: load_employees
SELECT CAST(row_number() OVER (ORDER BY employee_id) AS BIGINT) AS employee_key, employee_id, name,
       position, store_id, DATE '2023-01-01' AS start_date, CAST(NULL AS DATE) AS end_date,
       TRUE AS is_current
FROM load_employees
