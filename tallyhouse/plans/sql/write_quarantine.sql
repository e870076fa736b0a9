WITH
-- with: common_flags
day_rows AS (
  SELECT 'mysql' AS source_channel, key_text, rejected FROM orders_flagged, params WHERE run_date = params.d
  UNION ALL
  SELECT 'csv', key_text, rejected FROM drops_flagged, params WHERE drop_date = params.d
),
keyed AS (SELECT source_channel, key_text, count(*) AS n FROM day_rows WHERE NOT rejected GROUP BY ALL)
SELECT source_channel, 'null_required_field' AS reject_reason, count(*) AS rows FROM day_rows WHERE rejected GROUP BY ALL
UNION ALL
SELECT source_channel, CASE source_channel WHEN 'mysql' THEN 'duplicate_order_id' ELSE 'duplicate_txn_id' END, count(*)
FROM keyed WHERE n > 1 GROUP BY ALL
