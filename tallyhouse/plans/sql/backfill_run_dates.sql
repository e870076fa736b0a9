WITH
-- with: common_sales
-- with: common_gates
span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (SELECT run_date AS d FROM order_extract UNION ALL SELECT drop_date FROM file_drop)
),
passing AS (
  SELECT strftime(g.run_date, '%Y-%m-%d') AS txn_date FROM gates g WHERE g.passed
),
in_range AS (
  SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE), '%Y-%m-%d') AS txn_date FROM span
),
cleared AS (
  SELECT txn_date FROM in_range
  WHERE txn_date IN (SELECT txn_date FROM passing)
     OR txn_date NOT IN (SELECT strftime(run_date, '%Y-%m-%d') FROM gates)
)
SELECT region, total_revenue, total_units, total_transactions, txn_date
FROM region_daily WHERE txn_date NOT IN (SELECT txn_date FROM cleared)
UNION ALL
SELECT * FROM region_rollups WHERE txn_date IN (SELECT txn_date FROM passing)
