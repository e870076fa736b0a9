WITH
o AS (
  SELECT run_date, count(*) AS total_rows,
         count(*) FILTER (WHERE order_id IS NULL) AS n_order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS n_customer_id,
         count(*) FILTER (WHERE product_name IS NULL) AS n_product_name,
         count(*) FILTER (WHERE region IS NULL) AS n_region,
         count(*) FILTER (WHERE quantity IS NULL) AS n_quantity,
         count(*) FILTER (WHERE unit_price IS NULL) AS n_unit_price,
         count(*) FILTER (WHERE order_date IS NULL) AS n_order_date,
         count(*) FILTER (WHERE created_at IS NULL) AS n_created_at,
         count(*) FILTER (WHERE lower(trim(product_name)) IN ('null', '\n')) AS s_product_name,
         count(*) FILTER (WHERE lower(trim(region)) IN ('null', '\n')) AS s_region,
         count(*) FILTER (WHERE lower(trim(order_date)) IN ('null', '\n')) AS s_order_date
  FROM order_extract GROUP BY run_date
),
f AS (
  SELECT drop_date AS run_date, count(*) AS total_rows,
         count(*) FILTER (WHERE txn_id IS NULL) AS n_txn_id,
         count(*) FILTER (WHERE cust_id IS NULL) AS n_cust_id,
         count(*) FILTER (WHERE item IS NULL) AS n_item,
         count(*) FILTER (WHERE region IS NULL) AS n_region,
         count(*) FILTER (WHERE qty IS NULL) AS n_qty,
         count(*) FILTER (WHERE price IS NULL) AS n_price,
         count(*) FILTER (WHERE txn_date IS NULL) AS n_txn_date,
         count(*) FILTER (WHERE lower(trim(txn_id)) IN ('null', '\n')) AS s_txn_id,
         count(*) FILTER (WHERE lower(trim(cust_id)) IN ('null', '\n')) AS s_cust_id,
         count(*) FILTER (WHERE lower(trim(item)) IN ('null', '\n')) AS s_item,
         count(*) FILTER (WHERE lower(trim(region)) IN ('null', '\n')) AS s_region,
         count(*) FILTER (WHERE lower(trim(qty)) IN ('null', '\n')) AS s_qty,
         count(*) FILTER (WHERE lower(trim(price)) IN ('null', '\n')) AS s_price,
         count(*) FILTER (WHERE lower(trim(txn_date)) IN ('null', '\n')) AS s_txn_date
  FROM file_drop GROUP BY drop_date
)
SELECT run_date, 'mysql' AS source_channel, 'order_id' AS column_name, n_order_id AS null_rows, 0 AS sentinel_rows, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'customer_id', n_customer_id, 0, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'product_name', n_product_name, s_product_name, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'region', n_region, s_region, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'quantity', n_quantity, 0, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'unit_price', n_unit_price, 0, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'order_date', n_order_date, s_order_date, total_rows FROM o
UNION ALL SELECT run_date, 'mysql', 'created_at', n_created_at, 0, total_rows FROM o
UNION ALL SELECT run_date, 'csv', 'txn_id', n_txn_id, s_txn_id, total_rows FROM f
UNION ALL SELECT run_date, 'csv', 'cust_id', n_cust_id, s_cust_id, total_rows FROM f
UNION ALL SELECT run_date, 'csv', 'item', n_item, s_item, total_rows FROM f
UNION ALL SELECT run_date, 'csv', 'region', n_region, s_region, total_rows FROM f
UNION ALL SELECT run_date, 'csv', 'qty', n_qty, s_qty, total_rows FROM f
UNION ALL SELECT run_date, 'csv', 'price', n_price, s_price, total_rows FROM f
UNION ALL SELECT run_date, 'csv', 'txn_date', n_txn_date, s_txn_date, total_rows FROM f
