WITH
-- with: common_sales
-- with: common_gates
days AS (SELECT DISTINCT run_date FROM gates),
checked AS (
  SELECT run_date, 'mysql' AS c, 1 AS n, 0 AS v, 1 AS r FROM orders_flagged WHERE rejected
  UNION ALL SELECT run_date, 'mysql', copies, CAST(copies = 1 AS INTEGER), CAST(copies > 1 AS INTEGER) FROM orders_keys
  UNION ALL SELECT drop_date, 'csv', 1, 0, 1 FROM drops_flagged WHERE rejected
  UNION ALL SELECT drop_date, 'csv', copies, CAST(copies = 1 AS INTEGER), CAST(copies > 1 AS INTEGER) FROM drops_keys
  UNION ALL SELECT run_date, c, 0, 0, 0 FROM days, (VALUES ('mysql'), ('csv')) AS x(c)
),
per_channel AS (SELECT run_date, c, sum(n) AS n, sum(v) AS v, sum(r) AS r FROM checked GROUP BY run_date, c),
passing AS (SELECT run_date FROM gates WHERE passed),
facts AS (
  SELECT p.run_date, count(s.run_date) AS n, count(*) FILTER (WHERE s.was_negative_qty) AS negatives, coalesce(sum(s.revenue), 0) AS revenue
  FROM passing p LEFT JOIN sales_rev s USING (run_date) GROUP BY p.run_date
)
SELECT run_date, 'validate' AS stage, c AS source_channel, 'total_rows' AS metric, CAST(n AS DOUBLE) AS value FROM per_channel
UNION ALL SELECT run_date, 'validate', c, 'valid_rows', v FROM per_channel
UNION ALL SELECT run_date, 'validate', c, 'rejected_rows', r FROM per_channel
UNION ALL SELECT run_date, 'validate', NULL, 'total_rows', total_rows FROM gates
UNION ALL SELECT run_date, 'validate', NULL, 'rejected_rows', rejected_rows FROM gates
UNION ALL SELECT run_date, 'validate', NULL, 'reject_pct', CAST(rejected_rows AS DOUBLE) * 100 / total_rows FROM gates
UNION ALL SELECT run_date, 'transform', NULL, 'rows_before', sum(v) FROM per_channel JOIN passing USING (run_date) GROUP BY run_date
UNION ALL SELECT run_date, 'transform', NULL, 'rows_after', n FROM facts
UNION ALL SELECT run_date, 'transform', NULL, 'negatives_fixed', negatives FROM facts
UNION ALL SELECT run_date, 'aggregate', NULL, 'total_transactions', n FROM facts
UNION ALL SELECT run_date, 'aggregate', NULL, 'total_revenue', CAST(revenue AS DOUBLE) FROM facts
UNION ALL SELECT run_date, 'load', NULL, 'region_daily_rows', (SELECT count(*) FROM (SELECT DISTINCT region FROM sales s WHERE s.run_date = p.run_date)) FROM passing p
UNION ALL SELECT run_date, 'load', NULL, 'region_product_daily_rows',
  (SELECT count(*) FROM (SELECT DISTINCT region, product_name FROM sales s WHERE s.run_date = p.run_date)) FROM passing p
