-- Every day of the default calendar with its key, parts and English names.
SELECT year * 10000 + month * 100 + day AS date_id, full_date, day, month, year,
       (month + 2) // 3 AS quarter, weekday + 1 AS day_of_week,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][weekday + 1] AS day_name,
       ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November',
        'December'][month] AS month_name,
       weekday % 6 = 0 AS is_weekend
FROM (SELECT full_date, CAST(date_part('day', full_date) AS INTEGER) AS day, CAST(date_part('month', full_date) AS INTEGER) AS month,
             CAST(date_part('year', full_date) AS INTEGER) AS year, CAST(date_part('dow', full_date) AS INTEGER) AS weekday
      FROM (SELECT DATE '2022-01-01' + CAST(n AS INTEGER) AS full_date FROM range(1826) AS r(n)))
