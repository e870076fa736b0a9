WITH r AS (
  SELECT txn_date, CAST(sum(total_units) AS BIGINT) AS region_units, sum(total_revenue) AS region_revenue
  FROM region_daily GROUP BY txn_date
),
p AS (
  SELECT txn_date, CAST(sum(total_units) AS BIGINT) AS product_units, sum(total_revenue) AS product_revenue
  FROM region_product_daily GROUP BY txn_date
)
SELECT coalesce(r.txn_date, p.txn_date) AS txn_date, region_units, product_units, region_revenue, product_revenue,
       coalesce(r.txn_date IS NOT NULL AND p.txn_date IS NOT NULL
                AND region_units IS NOT DISTINCT FROM product_units
                AND abs(region_revenue - product_revenue) < 0.01, false) AS agree
FROM r FULL OUTER JOIN p ON r.txn_date = p.txn_date
