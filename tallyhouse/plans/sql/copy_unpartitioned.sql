SELECT region, total_revenue, total_units, total_transactions, txn_date FROM region_daily
