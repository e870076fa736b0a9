SELECT sum(total_revenue) AS revenue
FROM region_daily
WHERE txn_date = (SELECT max(txn_date) FROM region_daily)
