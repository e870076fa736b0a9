WITH
-- with: common_sales
per_customer AS (
  SELECT customer_id, sum(revenue) AS rev, count(*) AS transactions
  FROM sales_rev WHERE customer_id IS NOT NULL GROUP BY customer_id
),
total AS (SELECT sum(rev) AS t FROM per_customer),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id ASC) AS position FROM per_customer
)
SELECT CAST(position AS INTEGER) AS position, customer_id, CAST(rev AS DOUBLE) AS revenue, transactions,
       CASE WHEN total.t <> 0 THEN CAST(rev AS DOUBLE) / CAST(total.t AS DOUBLE) END AS share
FROM ranked, total
WHERE position <= 20
