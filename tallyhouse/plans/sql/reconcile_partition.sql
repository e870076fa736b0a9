WITH params AS (SELECT max(txn_date) AS t, CAST(max(txn_date) AS DATE) AS d FROM region_daily),
loaded AS (
  SELECT CAST(sum(total_units) AS BIGINT) AS total_units, sum(total_revenue) AS total_revenue,
         CAST(sum(total_transactions) AS BIGINT) AS total_transactions
  FROM region_daily, params WHERE txn_date = params.t
),
raw AS (
  SELECT (SELECT count(*) FROM order_extract, params WHERE run_date = params.d)
       + (SELECT count(*) FROM file_drop, params WHERE drop_date = params.d) AS raw_rows
)
SELECT total_units, total_revenue, total_transactions, CAST(raw_rows AS BIGINT) AS raw_rows,
       total_transactions <= raw_rows AS consistent
FROM loaded, raw
