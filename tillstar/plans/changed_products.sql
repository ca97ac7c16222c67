-- The last valid change row per product from the product change files (one per file first).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY product_id
           ORDER BY feed_file DESC, category NULLS LAST, sub_category NULLS LAST, description_en NULLS LAST,
                    color NULLS LAST, sizes NULLS LAST, production_cost NULLS LAST,
                    create_date NULLS LAST, update_date NULLS LAST, is_active NULLS LAST) AS rn
  FROM (
    SELECT product_id,
           CASE WHEN length(category) > 100 THEN rtrim(category) ELSE category END AS category,
           CASE WHEN length(sub_category) > 100 THEN rtrim(sub_category) ELSE sub_category END AS sub_category,
           CASE WHEN length(description_en) > 500 THEN rtrim(description_en) ELSE description_en END
             AS description_en,
           CASE WHEN length(color) > 100 THEN rtrim(color) ELSE color END AS color,
           CASE WHEN length(sizes) > 100 THEN rtrim(sizes) ELSE sizes END AS sizes,
           production_cost, create_date, update_date, is_active, feed_file
    FROM product_feed
    WHERE starts_with(feed_file, 'products/changes_')
  ) conformed
  WHERE product_id IS NOT NULL
    AND coalesce(length(rtrim(category)), 0) <= 100
    AND coalesce(length(rtrim(sub_category)), 0) <= 100
    AND coalesce(length(rtrim(description_en)), 0) <= 500
    AND coalesce(length(rtrim(color)), 0) <= 100
    AND coalesce(length(rtrim(sizes)), 0) <= 100
) ranked
WHERE rn = 1
