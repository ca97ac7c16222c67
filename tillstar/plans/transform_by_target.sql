-- uses: load_stores, load_products, load_customers, load_employees, load_transactions
SELECT 'dim_stores' AS target_name,
       ['store_id', 'store_name', 'city', 'country', 'zip_code', 'latitude', 'longitude', 'create_date',
        'update_date', 'is_active'] AS output_columns,
       (SELECT count(*) FROM load_stores) AS row_count
UNION ALL SELECT 'dim_products',
       ['product_id', 'category', 'sub_category', 'description', 'base_cost', 'size', 'color', 'create_date',
        'update_date', 'is_active'], (SELECT count(*) FROM load_products)
UNION ALL SELECT 'dim_customers',
       ['customer_id', 'name', 'email', 'telephone', 'city', 'country', 'gender', 'date_of_birth',
        'create_date', 'update_date'], (SELECT count(*) FROM load_customers)
UNION ALL SELECT 'dim_employees',
       ['employee_id', 'name', 'position', 'store_id', 'start_date', 'end_date', 'is_current'],
       (SELECT count(*) FROM load_employees)
UNION ALL SELECT 'fact_sales',
       ['invoice_id', 'transaction_type', 'payment_method', 'sku', 'color', 'size', 'quantity', 'unit_price',
        'discount', 'line_total', 'cost_amount', 'profit_amount', 'transaction_time', 'line_id', 'date_id',
        'customer_id', 'store_id', 'product_id', 'employee_id'], (SELECT count(*) FROM load_transactions)
