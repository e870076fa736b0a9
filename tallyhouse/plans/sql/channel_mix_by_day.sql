WITH
-- with: common_sales
per_channel AS (
  SELECT run_date, source_channel, count(*) AS transactions, sum(revenue) AS rev
  FROM sales_rev GROUP BY run_date, source_channel
),
with_day AS (
  SELECT *, sum(rev) OVER (PARTITION BY run_date) AS day_rev FROM per_channel
)
SELECT run_date, source_channel, transactions, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN rev IS NOT NULL AND day_rev IS NOT NULL AND day_rev <> 0
            THEN CAST(rev AS DOUBLE) / CAST(day_rev AS DOUBLE) END AS revenue_share
FROM with_day
