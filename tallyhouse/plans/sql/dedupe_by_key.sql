WITH
-- with: common_flags
-- with: common_conform
everything AS (
  SELECT * EXCLUDE (valid_row) FROM db_conformed_all WHERE NOT valid_row
  UNION ALL BY NAME
  SELECT * EXCLUDE (valid_row) FROM file_conformed_all WHERE NOT valid_row
)
SELECT run_date, txn_id, customer_id, product_name, region, quantity, unit_price, txn_date, was_negative_qty, source_channel
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_date, source_channel, txn_id
    ORDER BY customer_id ASC NULLS LAST, product_name ASC NULLS LAST, region ASC NULLS LAST,
             quantity ASC NULLS LAST, unit_price ASC NULLS LAST, txn_date ASC NULLS LAST,
             was_negative_qty ASC NULLS LAST) AS rn
  FROM everything)
WHERE rn = 1
