-- The pooled gate of every run date (needs common_flags).
gate_rows AS (
  SELECT run_date, 1 AS n, 1 AS r FROM orders_flagged WHERE rejected
  UNION ALL SELECT run_date, copies, CASE WHEN copies > 1 THEN 1 ELSE 0 END FROM orders_keys
  UNION ALL SELECT drop_date, 1, 1 FROM drops_flagged WHERE rejected
  UNION ALL SELECT drop_date, copies, CASE WHEN copies > 1 THEN 1 ELSE 0 END FROM drops_keys
),
gates AS (
  SELECT run_date, sum(n) AS total_rows, sum(r) AS rejected_rows,
         CASE WHEN sum(n) = 0 THEN 0.0 ELSE CAST(sum(r) AS DOUBLE) * 100.0 / CAST(sum(n) AS DOUBLE) END <= 5.0 AS passed
  FROM gate_rows GROUP BY run_date
),
region_rollups AS (
  SELECT region, CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
         count(*) AS total_transactions, strftime(run_date, '%Y-%m-%d') AS txn_date
  FROM sales_rev GROUP BY run_date, region
),
region_product_rollups AS (
  SELECT region, product_name, CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
         strftime(run_date, '%Y-%m-%d') AS txn_date
  FROM sales_rev GROUP BY run_date, region, product_name
)
