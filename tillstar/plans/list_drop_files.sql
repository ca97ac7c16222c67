-- The files each drop folder contributes to each operational table.
SELECT file_name, drop_folder, table_name FROM (
  SELECT file_name, split_part(file_name, '/', 1) AS drop_folder,
         CASE substr(file_name, length(split_part(file_name, '/', 1)) + 2)
           WHEN 'customers.csv' THEN 'customers' WHEN 'stores.csv' THEN 'stores'
           WHEN 'employees.csv' THEN 'employees' WHEN 'products.csv' THEN 'products'
           ELSE CASE WHEN regexp_matches(substr(file_name, length(split_part(file_name, '/', 1)) + 2),
                                         '^transactions/[^/]+\.csv$') THEN 'transactions' END
         END AS table_name
  FROM csv_drops
) f
WHERE table_name IS NOT NULL
