WITH
-- with: common_sales
-- with: common_gates
done AS (SELECT 1)
SELECT region, total_revenue, total_units, total_transactions, txn_date
FROM region_daily, params WHERE CAST(txn_date AS DATE) <> params.d
UNION ALL
SELECT r.* FROM region_rollups r, params WHERE CAST(r.txn_date AS DATE) = params.d
