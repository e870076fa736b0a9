WITH params AS (SELECT strftime(date_trunc('month', CAST(max(txn_date) AS DATE)), '%Y-%m-%d') AS start FROM region_daily)
SELECT region, product_name, total_revenue, total_units, txn_date
FROM region_product_daily, params
WHERE txn_date >= params.start
