WITH
-- with: common_sales
-- with: common_gates
arrived AS (
  SELECT 'mysql' AS source_channel, o.run_date, o.key_text, o.rejected, k.copies,
         CAST(CASE WHEN o.quantity <> -2147483648 THEN abs(o.quantity) END AS DECIMAL(10,0)) * o.unit_price AS revenue
  FROM orders_flagged o LEFT JOIN orders_keys k ON k.run_date = o.run_date AND k.order_id = o.order_id
  UNION ALL
  SELECT 'csv', f.drop_date, f.key_text, f.rejected, k.copies,
         CASE WHEN regexp_full_match(trim(f.qty), '[+-]?[0-9]+') AND TRY_CAST(trim(f.qty) AS INTEGER) <> -2147483648
              THEN CAST(abs(TRY_CAST(trim(f.qty) AS INTEGER)) AS DECIMAL(10,0)) END
         * CASE WHEN regexp_full_match(trim(f.price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(round(TRY_CAST(regexp_extract(trim(f.price), '^([+-]?[0-9]*(\.[0-9]{0,3})?)', 1) AS DECIMAL(11,3)), 2) AS DECIMAL(10,2)) END
  FROM drops_flagged f LEFT JOIN drops_keys k ON k.drop_date = f.drop_date AND k.txn_id = f.txn_id
),
judged AS (
  SELECT a.*, g.passed, NOT a.rejected AND a.copies = 1 AS valid_row, NOT a.rejected AND a.copies > 1 AS repeated
  FROM arrived a JOIN gates g USING (run_date) WHERE a.key_text IS NOT NULL
)
SELECT source_channel, key_text AS txn_id,
       CASE WHEN bool_or(valid_row) THEN 'gate_failed'
            WHEN bool_or(repeated) THEN CASE source_channel WHEN 'mysql' THEN 'duplicate_order_id' ELSE 'duplicate_txn_id' END
            ELSE 'null_required_field' END AS reason,
       min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS rows, CAST(max(revenue) AS DOUBLE) AS revenue_at_stake
FROM judged GROUP BY source_channel, key_text HAVING NOT bool_or(valid_row AND passed)
