WITH
-- with: common_sales
done AS (SELECT 1)
SELECT run_date, source_channel, txn_id, revenue FROM sales_rev
