SELECT txn_id, cust_id, item, region, qty, price, txn_date
FROM file_drop
WHERE drop_date = (SELECT CAST(max(txn_date) AS DATE) FROM region_daily)
