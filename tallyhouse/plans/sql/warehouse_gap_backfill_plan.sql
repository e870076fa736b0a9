WITH raw AS (
  SELECT run_date, sum(n) AS raw_rows FROM (
    SELECT run_date, count(*) AS n FROM order_extract GROUP BY run_date
    UNION ALL
    SELECT drop_date, count(*) FROM file_drop GROUP BY drop_date)
  GROUP BY run_date
),
per_row AS (
  SELECT region, total_revenue, total_units, total_transactions, txn_date, count(*) AS n
  FROM region_daily GROUP BY ALL
),
stored AS (
  SELECT CAST(txn_date AS DATE) AS run_date, max(n) AS most FROM per_row GROUP BY 1
)
SELECT r.run_date,
       CASE WHEN s.most IS NULL THEN 'missing' ELSE 'repeated' END AS status,
       CAST(r.raw_rows AS BIGINT) AS raw_rows
FROM raw r LEFT JOIN stored s USING (run_date)
WHERE r.raw_rows > 0 AND (s.most IS NULL OR s.most > 1)
