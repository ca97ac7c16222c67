-- uses: load_stores
-- Valid employee change rows, one per (employee, change file), whose store is stored.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY employee_id, feed_file
           ORDER BY store_id NULLS LAST, name NULLS LAST, position NULLS LAST,
                    create_date NULLS LAST, update_date NULLS LAST, is_active NULLS LAST) AS rn
  FROM (
    SELECT employee_id, store_id,
           CASE WHEN length(name) > 255 THEN rtrim(name) ELSE name END AS name,
           CASE WHEN length(position) > 100 THEN rtrim(position) ELSE position END AS position,
           create_date, update_date, is_active, feed_file
    FROM staff_feed
    WHERE starts_with(feed_file, 'employees/changes_')
  ) conformed
  WHERE employee_id IS NOT NULL AND store_id IS NOT NULL AND name IS NOT NULL
    AND length(rtrim(name)) <= 255
    AND coalesce(length(rtrim(position)), 0) <= 100
) ranked
WHERE rn = 1 AND store_id IN (SELECT store_id FROM load_stores)
