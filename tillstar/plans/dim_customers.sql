-- uses: load_customers
SELECT customer_id, name, email, telephone, city, country, gender, date_of_birth,
       CAST(NULL AS DATE) AS create_date, CAST(NULL AS DATE) AS update_date
FROM load_customers
