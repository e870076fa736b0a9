WITH
-- with: common_sales
done AS (SELECT 1)
SELECT run_date, count(*) AS total_transactions, coalesce(CAST(sum(revenue) AS DOUBLE), 0.0) AS total_revenue
FROM sales_rev
GROUP BY run_date
