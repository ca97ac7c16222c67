-- uses: customers_survivors
-- Customers that pass the table's rules, one per customer_id (earliest file, then smallest values).
SELECT customer_id, name, email, telephone, city, country, gender, date_of_birth, create_date, update_date
FROM customers_survivors
