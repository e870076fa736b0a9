WITH
-- with: common_sales
day_rows AS (SELECT * FROM sales_rev, params WHERE run_date = params.d)
SELECT 'region_daily' AS table_name, count(*) AS rows FROM (SELECT DISTINCT region FROM day_rows)
UNION ALL
SELECT 'region_product_daily', count(*) FROM (SELECT DISTINCT region, product_name FROM day_rows)
