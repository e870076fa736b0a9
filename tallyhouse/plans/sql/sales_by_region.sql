WITH
-- with: common_sales
done AS (SELECT 1)
SELECT region,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       count(*) AS total_transactions,
       strftime(run_date, '%Y-%m-%d') AS txn_date
FROM sales_rev
GROUP BY run_date, region
