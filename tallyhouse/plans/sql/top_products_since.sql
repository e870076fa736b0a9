WITH params AS (SELECT strftime(date_trunc('year', CAST(max(txn_date) AS DATE)), '%Y-%m-%d') AS since FROM region_daily)
SELECT product_name, sum(total_revenue) AS revenue, CAST(sum(total_units) AS BIGINT) AS units
FROM region_product_daily, params
WHERE txn_date >= params.since
GROUP BY product_name
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST
LIMIT 10
