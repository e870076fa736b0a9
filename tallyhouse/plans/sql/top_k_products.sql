WITH
-- with: common_sales
products AS (
  SELECT product_name, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold, strftime(run_date, '%Y-%m-%d') AS txn_date
  FROM sales_rev GROUP BY run_date, product_name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY txn_date
                                    ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS position
  FROM products
)
SELECT * FROM ranked WHERE position <= 10
