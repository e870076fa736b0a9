WITH
-- with: common_sales
bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', txn_date) AS month
  FROM sales WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
),
first_month AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM first_month GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(size) AS retention
FROM bought JOIN first_month USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
