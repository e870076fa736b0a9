WITH
-- with: common_flags
ranked AS (
  SELECT o.* EXCLUDE (key_text, rejected),
         row_number() OVER (
           PARTITION BY o.run_date, o.order_id
           ORDER BY customer_id ASC NULLS LAST, product_name ASC NULLS LAST, region ASC NULLS LAST,
                    quantity ASC NULLS LAST, unit_price ASC NULLS LAST, order_date ASC NULLS LAST,
                    created_at ASC NULLS LAST) AS rn
  FROM orders_flagged o JOIN orders_keys k USING (run_date, order_id)
  WHERE NOT o.rejected AND k.copies > 1
)
SELECT * EXCLUDE (rn), 'duplicate_order_id' AS reject_reason FROM ranked WHERE rn = 1
