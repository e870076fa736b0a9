WITH
-- with: common_sales
db AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY run_date) AS rn
  FROM sales_rev WHERE source_channel = 'mysql'
)
SELECT txn_id, count(*) AS run_dates, min(run_date) AS first_run, max(run_date) AS last_run,
       CAST(sum(CASE WHEN rn > 1 THEN revenue END) AS DOUBLE) AS double_revenue
FROM db
GROUP BY txn_id
HAVING count(*) >= 2
