-- Every raw row of both channels with its run date, key text and null-check outcome.
params AS (
  SELECT CAST(max(txn_date) AS DATE) AS d FROM region_daily
),
orders_flagged AS (
  SELECT *,
         CAST(order_id AS VARCHAR) AS key_text,
         (order_id IS NULL OR customer_id IS NULL OR product_name IS NULL OR region IS NULL
          OR coalesce(lower(trim(region)) IN ('null', '\n'), false)) AS rejected
  FROM order_extract
),
drops_flagged AS (
  SELECT *,
         txn_id AS key_text,
         (txn_id IS NULL OR cust_id IS NULL OR item IS NULL OR region IS NULL) AS rejected
  FROM file_drop
),
orders_keys AS (
  SELECT run_date, order_id, count(*) AS copies
  FROM orders_flagged WHERE NOT rejected GROUP BY run_date, order_id
),
drops_keys AS (
  SELECT drop_date, txn_id, count(*) AS copies
  FROM drops_flagged WHERE NOT rejected GROUP BY drop_date, txn_id
),
orders_valid AS (
  SELECT o.* EXCLUDE (key_text, rejected)
  FROM orders_flagged o JOIN orders_keys k USING (run_date, order_id)
  WHERE NOT o.rejected AND k.copies = 1
),
drops_valid AS (
  SELECT f.* EXCLUDE (key_text, rejected)
  FROM drops_flagged f JOIN drops_keys k USING (drop_date, txn_id)
  WHERE NOT f.rejected AND k.copies = 1
)
