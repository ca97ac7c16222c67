-- uses: dim_customers, changed_customers
-- The customer dimension after its change files: the last change replaces all attributes.
SELECT coalesce(d.customer_id, c.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.name ELSE d.name END AS name,
       CASE WHEN c.customer_id IS NOT NULL THEN c.email ELSE d.email END AS email,
       CASE WHEN c.customer_id IS NOT NULL THEN c.telephone ELSE d.telephone END AS telephone,
       CASE WHEN c.customer_id IS NOT NULL THEN c.city ELSE d.city END AS city,
       CASE WHEN c.customer_id IS NOT NULL THEN c.country ELSE d.country END AS country,
       CASE WHEN c.customer_id IS NOT NULL THEN c.gender ELSE d.gender END AS gender,
       CASE WHEN c.customer_id IS NOT NULL THEN c.date_of_birth ELSE d.date_of_birth END AS date_of_birth,
       d.create_date AS create_date,
       CASE WHEN c.customer_id IS NOT NULL THEN c.update_date ELSE d.update_date END AS update_date
FROM dim_customers d FULL OUTER JOIN changed_customers c ON d.customer_id = c.customer_id
