WITH
-- with: common_sales
buyers AS (
  SELECT s.customer_id, nullif(trim(p.segment), '') AS segment, p.customer_name, sum(s.revenue) AS spent
  FROM sales_rev s LEFT JOIN customer_profile p ON p.customer_id = s.customer_id
  WHERE s.customer_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY spent DESC NULLS LAST, customer_id) AS place,
         sum(spent) OVER (PARTITION BY segment) AS total, count(*) OVER (PARTITION BY segment) AS customers
  FROM buyers
)
SELECT segment, customers, CAST(total AS DOUBLE) AS revenue,
       CAST(total AS DOUBLE) / nullif(CAST((SELECT sum(spent) FROM buyers) AS DOUBLE), 0) AS revenue_share,
       customer_id AS top_customer_id, customer_name AS top_customer_name,
       CAST(spent AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS top_customer_share
FROM ranked WHERE place = 1
