WITH
-- with: common_sales
before AS (
  SELECT run_date, count(*) AS rows_before FROM (
    SELECT run_date FROM orders_valid UNION ALL SELECT drop_date FROM drops_valid) GROUP BY run_date
),
after AS (
  SELECT run_date, count(*) AS rows_after, count(*) FILTER (WHERE was_negative_qty) AS negatives_fixed
  FROM sales GROUP BY run_date
)
SELECT b.run_date, b.rows_before, coalesce(a.rows_after, 0) AS rows_after, coalesce(a.negatives_fixed, 0) AS negatives_fixed
FROM before b LEFT JOIN after a USING (run_date)
