WITH
-- with: common_sales
latest AS (
  SELECT * FROM sales_rev WHERE txn_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_channel, txn_id ORDER BY run_date DESC) = 1
),
customers AS (
  SELECT customer_id, max(txn_date) AS last_day, count(*) AS sales, sum(revenue) AS exact
  FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id
),
ranked AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY last_day NULLS FIRST) - 1 AS older,
         rank() OVER (ORDER BY sales) - 1 AS rarer,
         rank() OVER (ORDER BY exact NULLS FIRST) - 1 AS poorer
  FROM customers
)
SELECT customer_id, last_day, sales, CAST(exact AS DOUBLE) AS revenue, CAST(1 + 5 * older // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * rarer // n AS INTEGER) AS frequency_score, CAST(1 + 5 * poorer // n AS INTEGER) AS revenue_score
FROM ranked
