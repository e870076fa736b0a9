WITH daily AS (
  SELECT CAST(txn_date AS DATE) AS txn_date, sum(total_revenue) AS revenue FROM region_daily GROUP BY 1
),
framed AS (
  SELECT txn_date, revenue,
         avg(revenue) OVER (ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d,
         lag(revenue) OVER (ORDER BY txn_date) AS prev
  FROM daily
)
SELECT txn_date, revenue, avg_7d,
       CASE WHEN prev IS NOT NULL AND revenue IS NOT NULL AND prev <> 0 THEN (revenue - prev) * 100.0 / prev END AS change_pct
FROM framed
