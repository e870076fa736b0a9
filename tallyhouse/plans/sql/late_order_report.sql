WITH
-- with: common_sales
done AS (SELECT 1)
SELECT run_date, source_channel,
       count(*) FILTER (WHERE txn_date < run_date) AS late_rows,
       count(*) FILTER (WHERE txn_date IS NULL) AS undated_rows,
       CAST(max(CASE WHEN txn_date < run_date THEN run_date - txn_date END) AS INTEGER) AS max_lag_days,
       CAST(sum(CASE WHEN txn_date < run_date THEN revenue END) AS DOUBLE) AS late_revenue
FROM sales_rev
GROUP BY run_date, source_channel
