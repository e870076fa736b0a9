WITH
-- with: common_sales
rp AS (
  SELECT run_date, region, product_name, sum(revenue) AS rev FROM sales_rev GROUP BY run_date, region, product_name
),
shared AS (
  SELECT *, sum(rev) OVER (PARTITION BY run_date, region) AS region_total FROM rp
)
SELECT region, product_name, CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN rev IS NOT NULL AND region_total <> 0 THEN CAST(rev AS DOUBLE) / CAST(region_total AS DOUBLE) END AS region_share,
       strftime(run_date, '%Y-%m-%d') AS txn_date
FROM shared
