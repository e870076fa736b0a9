SELECT region, count(*) AS rows
FROM order_extract
WHERE lower(trim(region)) IN ('null', '\n')
GROUP BY region
