SELECT order_id, customer_id, product_name, region, quantity, unit_price, order_date, created_at
FROM order_extract
WHERE run_date = (SELECT CAST(max(txn_date) AS DATE) FROM region_daily)
