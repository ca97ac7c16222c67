-- Rows of the employees feed that pass the row rules, one per key: the earliest file wins,
-- then the smallest values column by column (nulls last). Keeps feed_file.
SELECT employee_id, store_id, name, position, create_date, update_date, is_active, feed_file
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY employee_id
           ORDER BY feed_file, store_id NULLS LAST, name NULLS LAST, position NULLS LAST,
                    create_date NULLS LAST, update_date NULLS LAST, is_active NULLS LAST) AS rn
  FROM (
    SELECT employee_id, store_id,
           CASE WHEN length(name) > 255 THEN rtrim(name) ELSE name END AS name,
           CASE WHEN length(position) > 100 THEN rtrim(position) ELSE position END AS position,
           create_date, update_date, is_active, feed_file
    FROM staff_feed
  ) conformed
  WHERE employee_id IS NOT NULL AND store_id IS NOT NULL AND name IS NOT NULL
    AND length(rtrim(name)) <= 255
    AND coalesce(length(rtrim(position)), 0) <= 100
) ranked
WHERE rn = 1
