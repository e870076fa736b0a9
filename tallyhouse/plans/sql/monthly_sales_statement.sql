WITH lines AS (
  SELECT CAST(date_trunc('month', CAST(txn_date AS DATE)) AS DATE) AS month, region, product_name,
         grouping(region, product_name) AS level, sum(total_revenue) AS revenue, CAST(sum(total_units) AS BIGINT) AS units
  FROM region_product_daily
  GROUP BY GROUPING SETS ((month, region, product_name), (month, region), (month, product_name), (month))
)
SELECT a.month, a.region, a.product_name, a.revenue, a.units, b.revenue AS previous_revenue
FROM lines a LEFT JOIN lines b
  ON b.month + INTERVAL 1 MONTH = a.month AND b.level = a.level
 AND b.region IS NOT DISTINCT FROM a.region AND b.product_name IS NOT DISTINCT FROM a.product_name
