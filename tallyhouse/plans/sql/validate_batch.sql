WITH
-- with: common_flags
rows_of_day AS (
  SELECT 'mysql' AS source_channel, key_text AS txn_id, rejected FROM orders_flagged, params WHERE run_date = params.d
  UNION ALL
  SELECT 'csv', key_text, rejected FROM drops_flagged, params WHERE drop_date = params.d
),
keyed AS (
  SELECT source_channel, txn_id, count(*) AS n FROM rows_of_day WHERE NOT rejected GROUP BY ALL
)
SELECT source_channel, txn_id, 'null_required_field' AS status, count(*) AS rows FROM rows_of_day WHERE rejected GROUP BY ALL
UNION ALL SELECT source_channel, txn_id, 'valid', 1 FROM keyed WHERE n = 1
UNION ALL SELECT source_channel, txn_id, CASE source_channel WHEN 'mysql' THEN 'duplicate_order_id' ELSE 'duplicate_txn_id' END, 1
          FROM keyed WHERE n > 1
UNION ALL SELECT source_channel, txn_id, 'dropped', n - 1 FROM keyed WHERE n > 1
