WITH
-- with: common_flags
done AS (SELECT 1)
SELECT 'mysql' AS source_channel, run_date, CAST(order_id AS VARCHAR) AS txn_id, copies
FROM orders_keys WHERE copies > 1
UNION ALL
SELECT 'csv', drop_date, txn_id, copies FROM drops_keys WHERE copies > 1
