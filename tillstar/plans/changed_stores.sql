-- The last valid change row per store from the store change files (one per file first).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY store_id
           ORDER BY feed_file DESC, country NULLS LAST, city NULLS LAST, store_name NULLS LAST,
                    number_of_employees NULLS LAST, zip_code NULLS LAST, latitude NULLS LAST,
                    longitude NULLS LAST, create_date NULLS LAST, update_date NULLS LAST,
                    is_active NULLS LAST) AS rn
  FROM (
    SELECT store_id,
           CASE WHEN length(country) > 100 THEN rtrim(country) ELSE country END AS country,
           CASE WHEN length(city) > 100 THEN rtrim(city) ELSE city END AS city,
           CASE WHEN length(store_name) > 255 THEN rtrim(store_name) ELSE store_name END AS store_name,
           number_of_employees,
           CASE WHEN length(zip_code) > 20 THEN rtrim(zip_code) ELSE zip_code END AS zip_code,
           latitude, longitude, create_date, update_date, is_active, feed_file
    FROM store_feed
    WHERE starts_with(feed_file, 'stores/changes_')
  ) conformed
  WHERE store_id IS NOT NULL
    AND coalesce(length(rtrim(country)), 0) <= 100
    AND coalesce(length(rtrim(city)), 0) <= 100
    AND coalesce(length(rtrim(store_name)), 0) <= 255
    AND coalesce(length(rtrim(zip_code)), 0) <= 20
) ranked
WHERE rn = 1
