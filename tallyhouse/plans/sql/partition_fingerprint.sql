WITH params AS (SELECT max(txn_date) AS t FROM region_daily)
SELECT 'region_daily' AS table_name, count(*) AS rows, sum(total_revenue) AS revenue
FROM region_daily, params WHERE txn_date = params.t
UNION ALL
SELECT 'region_product_daily', count(*), sum(total_revenue)
FROM region_product_daily, params WHERE txn_date = params.t
