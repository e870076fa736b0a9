WITH
-- with: common_sales
done AS (SELECT 1)
SELECT product_name,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       strftime(run_date, '%Y-%m-%d') AS txn_date
FROM sales_rev
GROUP BY run_date, product_name
