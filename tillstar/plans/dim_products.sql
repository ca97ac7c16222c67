-- uses: load_products
SELECT product_id, category, sub_category, description_en AS description, production_cost AS base_cost,
       sizes AS size, color, DATE '2023-01-01' AS create_date, CAST(NULL AS DATE) AS update_date,
       TRUE AS is_active
FROM load_products
