WITH per_row AS (
  SELECT region, total_revenue, total_units, total_transactions, txn_date, count(*) AS n
  FROM region_daily GROUP BY ALL
),
per_day AS (
  SELECT CAST(txn_date AS DATE) AS day, CAST(sum(n) AS BIGINT) AS rows, max(n) AS most FROM per_row GROUP BY 1
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day
)
SELECT c.day,
       CASE WHEN p.rows IS NULL THEN 'missing' WHEN p.most > 1 THEN 'repeated' ELSE 'ok' END AS status,
       coalesce(p.rows, 0) AS rows
FROM calendar c LEFT JOIN per_day p USING (day)
