WITH
-- with: common_sales
done AS (SELECT 1)
SELECT txn_id, customer_id, product_name, region, quantity, unit_price, txn_date, was_negative_qty, source_channel
FROM sales, params WHERE run_date = params.d
