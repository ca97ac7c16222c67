-- uses: dim_products, changed_products
-- The product dimension after its change files, changes shaped as the dimension shapes rows.
SELECT coalesce(d.product_id, c.product_id) AS product_id,
       CASE WHEN c.product_id IS NOT NULL THEN c.category ELSE d.category END AS category,
       CASE WHEN c.product_id IS NOT NULL THEN c.sub_category ELSE d.sub_category END AS sub_category,
       CASE WHEN c.product_id IS NOT NULL THEN c.description_en ELSE d.description END AS description,
       CASE WHEN c.product_id IS NOT NULL THEN c.production_cost ELSE d.base_cost END AS base_cost,
       CASE WHEN c.product_id IS NOT NULL THEN c.sizes ELSE d.size END AS size,
       CASE WHEN c.product_id IS NOT NULL THEN c.color ELSE d.color END AS color,
       CASE WHEN d.product_id IS NOT NULL THEN d.create_date ELSE DATE '2023-01-01' END AS create_date,
       CASE WHEN c.product_id IS NOT NULL THEN c.update_date ELSE d.update_date END AS update_date,
       TRUE AS is_active
FROM dim_products d FULL OUTER JOIN changed_products c ON d.product_id = c.product_id
