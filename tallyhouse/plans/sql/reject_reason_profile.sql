WITH
-- with: common_flags
done AS (SELECT 1)
SELECT run_date, 'mysql' AS source_channel, 'null_required_field' AS reject_reason, count(*) AS rows
FROM orders_flagged WHERE rejected GROUP BY run_date
UNION ALL
SELECT run_date, 'mysql', 'duplicate_order_id', count(*) FROM orders_keys WHERE copies > 1 GROUP BY run_date
UNION ALL
SELECT drop_date, 'csv', 'null_required_field', count(*) FROM drops_flagged WHERE rejected GROUP BY drop_date
UNION ALL
SELECT drop_date, 'csv', 'duplicate_txn_id', count(*) FROM drops_keys WHERE copies > 1 GROUP BY drop_date
