-- The last valid change row per customer from the customer change files (one per file first).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id
           ORDER BY feed_file DESC, name NULLS LAST, email NULLS LAST, telephone NULLS LAST, city NULLS LAST,
                    country NULLS LAST, gender NULLS LAST, date_of_birth NULLS LAST,
                    create_date NULLS LAST, update_date NULLS LAST) AS rn
  FROM (
    SELECT customer_id,
           CASE WHEN length(name) > 255 THEN rtrim(name) ELSE name END AS name,
           CASE WHEN length(email) > 255 THEN rtrim(email) ELSE email END AS email,
           CASE WHEN length(telephone) > 50 THEN rtrim(telephone) ELSE telephone END AS telephone,
           CASE WHEN length(city) > 100 THEN rtrim(city) ELSE city END AS city,
           CASE WHEN length(country) > 100 THEN rtrim(country) ELSE country END AS country,
           CASE WHEN length(gender) > 1 THEN rtrim(gender) ELSE gender END AS gender,
           date_of_birth, create_date, update_date, feed_file
    FROM shopper_feed
    WHERE starts_with(feed_file, 'customers/changes_')
  ) conformed
  WHERE customer_id IS NOT NULL AND name IS NOT NULL
    AND length(rtrim(name)) <= 255
    AND coalesce(length(rtrim(email)), 0) <= 255
    AND coalesce(length(rtrim(telephone)), 0) <= 50
    AND coalesce(length(rtrim(city)), 0) <= 100
    AND coalesce(length(rtrim(country)), 0) <= 100
    AND coalesce(length(rtrim(gender)), 0) <= 1
) ranked
WHERE rn = 1
