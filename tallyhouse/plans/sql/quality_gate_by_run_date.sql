WITH
-- with: common_flags
statuses AS (
  SELECT run_date, 1 AS n, CASE WHEN rejected THEN 1 ELSE 0 END AS r FROM orders_flagged WHERE rejected
  UNION ALL SELECT run_date, copies, CASE WHEN copies > 1 THEN 1 ELSE 0 END FROM orders_keys
  UNION ALL SELECT drop_date, 1, 1 FROM drops_flagged WHERE rejected
  UNION ALL SELECT drop_date, copies, CASE WHEN copies > 1 THEN 1 ELSE 0 END FROM drops_keys
),
per_date AS (
  SELECT run_date, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(r) AS BIGINT) AS rejected_rows FROM statuses GROUP BY run_date
)
SELECT run_date, total_rows, rejected_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE CAST(rejected_rows AS DOUBLE) * 100.0 / CAST(total_rows AS DOUBLE) END AS reject_pct,
       (CASE WHEN total_rows = 0 THEN 0.0 ELSE CAST(rejected_rows AS DOUBLE) * 100.0 / CAST(total_rows AS DOUBLE) END) <= 5.0 AS passed
FROM per_date
