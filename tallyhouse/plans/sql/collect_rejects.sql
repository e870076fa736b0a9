WITH
-- with: common_flags
ranked AS (
  SELECT f.* EXCLUDE (key_text, rejected),
         row_number() OVER (
           PARTITION BY f.drop_date, f.txn_id
           ORDER BY cust_id ASC NULLS LAST, item ASC NULLS LAST, region ASC NULLS LAST, qty ASC NULLS LAST,
                    price ASC NULLS LAST, txn_date ASC NULLS LAST) AS rn
  FROM drops_flagged f JOIN drops_keys k USING (drop_date, txn_id)
  WHERE NOT f.rejected AND k.copies > 1
)
SELECT * EXCLUDE (key_text, rejected), 'null_required_field' AS reject_reason FROM drops_flagged WHERE rejected
UNION ALL
SELECT * EXCLUDE (rn), 'duplicate_txn_id' FROM ranked WHERE rn = 1
