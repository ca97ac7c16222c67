-- uses: load_customers
-- Customers that share an email or a telephone, over any chain, are one person with the smallest id among them.
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS customers
FROM (
  WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM load_customers WHERE trim(email) <> ''
    UNION ALL
    SELECT customer_id, 'telephone', regexp_replace(regexp_replace(telephone, '^\s*\+84', '0'), '[^0-9]', '', 'g')
    FROM load_customers WHERE regexp_replace(telephone, '[^0-9]', '', 'g') <> ''
  ), linked AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other FROM contacts a JOIN contacts b ON a.kind = b.kind AND a.value = b.value
  ), reached AS (
    SELECT customer_id, customer_id AS other FROM load_customers
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN linked l ON l.customer_id = r.other
  )
  SELECT customer_id, min(other) AS person_id FROM reached GROUP BY customer_id
)
