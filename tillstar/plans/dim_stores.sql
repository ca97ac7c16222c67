-- uses: load_stores
SELECT store_id, store_name, city, country, zip_code, latitude, longitude,
       DATE '2023-01-01' AS create_date, CAST(NULL AS DATE) AS update_date, TRUE AS is_active
FROM load_stores
