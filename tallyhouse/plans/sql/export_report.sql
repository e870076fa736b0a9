WITH
-- with: common_sales
products AS (
  SELECT product_name, CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         strftime(run_date, '%Y-%m-%d') AS txn_date
  FROM sales_rev, params WHERE run_date = params.d GROUP BY run_date, product_name
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS line_no, *
FROM products
