-- The validated, conformed and de-duplicated sales of every run date, with exact line revenue.
-- with: common_flags
-- with: common_conform
file_deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_date, txn_id
      ORDER BY customer_id ASC NULLS LAST, product_name ASC NULLS LAST, region ASC NULLS LAST,
               quantity ASC NULLS LAST, unit_price ASC NULLS LAST, txn_date ASC NULLS LAST,
               was_negative_qty ASC NULLS LAST) AS rn
    FROM file_conformed_all WHERE valid_row)
  WHERE rn = 1
),
sales AS (
  SELECT run_date, txn_id, customer_id, product_name, region, quantity, unit_price, txn_date,
         was_negative_qty, source_channel
  FROM db_conformed_all WHERE valid_row
  UNION ALL
  SELECT run_date, txn_id, customer_id, product_name, region, quantity, unit_price, txn_date,
         was_negative_qty, source_channel
  FROM file_deduped
),
sales_rev AS (
  SELECT *, CAST(quantity AS DECIMAL(10,0)) * unit_price AS revenue FROM sales
)
