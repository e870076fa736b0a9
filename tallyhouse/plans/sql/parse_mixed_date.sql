SELECT order_date,
       CAST(CASE
         WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
         WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')
         WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%m-%d-%Y')
         WHEN regexp_full_match(order_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
           THEN try_strptime(order_date, '%d-%b-%Y')
       END AS DATE) AS order_day
FROM (SELECT DISTINCT order_date FROM order_extract)
