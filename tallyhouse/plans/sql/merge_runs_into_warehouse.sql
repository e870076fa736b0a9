WITH
-- with: common_sales
-- with: common_gates
passing AS (SELECT strftime(run_date, '%Y-%m-%d') AS txn_date FROM gates WHERE passed)
SELECT region, total_revenue, total_units, total_transactions, txn_date
FROM region_daily WHERE txn_date NOT IN (SELECT txn_date FROM passing)
UNION ALL
SELECT * FROM region_rollups WHERE txn_date IN (SELECT txn_date FROM passing)
