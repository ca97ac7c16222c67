-- uses: fact_sales, dim_products
-- Cost is the product's base cost times quantity; profit is line total minus cost.
SELECT f.invoice_id, f.line_id, f.product_id,
       CAST(p.base_cost * f.quantity AS DECIMAL(12,2)) AS cost_amount,
       CAST(f.line_total - CAST(p.base_cost * f.quantity AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS profit_amount
FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
