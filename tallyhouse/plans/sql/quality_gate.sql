WITH
-- with: common_flags
day_rows AS (
  SELECT 1 AS n, 1 AS r FROM orders_flagged, params WHERE run_date = params.d AND rejected
  UNION ALL SELECT copies, CASE WHEN copies > 1 THEN 1 ELSE 0 END FROM orders_keys, params WHERE run_date = params.d
  UNION ALL SELECT 1, 1 FROM drops_flagged, params WHERE drop_date = params.d AND rejected
  UNION ALL SELECT copies, CASE WHEN copies > 1 THEN 1 ELSE 0 END FROM drops_keys, params WHERE drop_date = params.d
),
totals AS (SELECT coalesce(sum(n), 0) AS t, coalesce(sum(r), 0) AS r FROM day_rows)
SELECT CAST(t AS BIGINT) AS total_rows, CAST(r AS BIGINT) AS rejected_rows,
       CASE WHEN t = 0 THEN 0.0 ELSE CAST(r AS DOUBLE) * 100.0 / CAST(t AS DOUBLE) END AS reject_pct,
       (CASE WHEN t = 0 THEN 0.0 ELSE CAST(r AS DOUBLE) * 100.0 / CAST(t AS DOUBLE) END) <= 5.0 AS passed
FROM totals
