WITH
-- with: common_sales
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_channel, txn_id ORDER BY run_date DESC) AS rn FROM sales_rev)
  WHERE rn = 1
)
SELECT txn_date, region,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       count(*) AS total_transactions
FROM latest
GROUP BY txn_date, region
