-- Conforming rules of both channels, applied to any rows with the channel's columns.
db_conformed_all AS (
  SELECT run_date,
         CAST(order_id AS VARCHAR) AS txn_id,
         customer_id,
         nullif(trim(product_name), '') AS product_name,
         nullif(trim(region), '') AS region,
         CASE WHEN quantity <> -2147483648 THEN abs(quantity) END AS quantity,
         unit_price,
         CAST(CASE
           WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
           WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')
           WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%m-%d-%Y')
           WHEN regexp_full_match(order_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
             THEN try_strptime(order_date, '%d-%b-%Y')
         END AS DATE) AS txn_date,
         quantity < 0 AS was_negative_qty,
         'mysql' AS source_channel,
         valid_row
  FROM (SELECT *, true AS valid_row FROM orders_valid
        UNION ALL BY NAME
        SELECT * EXCLUDE (key_text, rejected), false AS valid_row FROM orders_flagged)
),
file_parsed_all AS (
  SELECT drop_date AS run_date,
         nullif(trim(txn_id), '') AS txn_id,
         CASE WHEN regexp_full_match(trim(cust_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(cust_id) AS BIGINT) END AS customer_id,
         nullif(trim(item), '') AS product_name,
         nullif(trim(region), '') AS region,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty) AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN round(TRY_CAST(regexp_extract(trim(price), '^([+-]?[0-9]*(\.[0-9]{0,3})?)', 1) AS DECIMAL(38,3)), 2) END AS p,
         CAST(CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(txn_date, '%Y-%m-%d') END AS DATE) AS txn_date,
         valid_row
  FROM (SELECT *, true AS valid_row FROM drops_valid
        UNION ALL BY NAME
        SELECT * EXCLUDE (key_text, rejected), false AS valid_row FROM drops_flagged)
),
file_conformed_all AS (
  SELECT run_date, txn_id, customer_id, product_name, region,
         CASE WHEN q <> -2147483648 THEN abs(q) END AS quantity,
         CASE WHEN abs(p) < 100000000 THEN CAST(p AS DECIMAL(10,2)) END AS unit_price,
         txn_date,
         q < 0 AS was_negative_qty,
         'csv' AS source_channel,
         valid_row
  FROM file_parsed_all
)
