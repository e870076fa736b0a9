WITH texts AS (
  SELECT region AS raw_region, 1 AS db, 0 AS file FROM order_extract WHERE region IS NOT NULL
  UNION ALL
  SELECT region, 0, 1 FROM file_drop WHERE region IS NOT NULL
),
counted AS (
  SELECT raw_region, CAST(sum(db) AS BIGINT) AS database_rows, CAST(sum(file) AS BIGINT) AS file_rows,
         lower(regexp_replace(raw_region, '^\s+|\s+$', '', 'g')) AS base_region
  FROM texts GROUP BY raw_region
)
SELECT base_region, raw_region, database_rows, file_rows
FROM counted
WHERE base_region IN (SELECT base_region FROM counted GROUP BY base_region HAVING count(*) >= 2)
