WITH
-- with: common_sales
-- with: common_gates
done AS (SELECT 1)
SELECT region, product_name, total_revenue, total_units, txn_date
FROM region_product_daily, params WHERE CAST(txn_date AS DATE) <> params.d
UNION ALL
SELECT r.* FROM region_product_rollups r, params WHERE CAST(r.txn_date AS DATE) = params.d
