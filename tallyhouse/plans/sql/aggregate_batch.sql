WITH
-- with: common_sales
done AS (SELECT 1)
SELECT region, product_name, CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
       strftime(run_date, '%Y-%m-%d') AS txn_date
FROM sales_rev, params WHERE run_date = params.d
GROUP BY run_date, region, product_name
