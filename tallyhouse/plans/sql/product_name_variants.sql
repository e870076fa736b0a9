WITH names AS (
  SELECT product_name AS raw_name FROM order_extract WHERE product_name IS NOT NULL
  UNION ALL
  SELECT item FROM file_drop WHERE item IS NOT NULL
),
counted AS (
  SELECT raw_name, count(*) AS rows, lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')) AS base_name
  FROM names GROUP BY raw_name
)
SELECT base_name, raw_name, rows
FROM counted
WHERE base_name IN (SELECT base_name FROM counted GROUP BY base_name HAVING count(*) >= 2)
