-- uses: products_survivors
-- Products that pass the table's rules, one per product_id (earliest file, then smallest values).
SELECT product_id, category, sub_category, description_en, color, sizes, production_cost, create_date, update_date, is_active
FROM products_survivors
