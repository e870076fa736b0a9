WITH
-- with: common_flags
done AS (SELECT 1)
SELECT 'mysql' AS source_channel, run_date, count(*) FILTER (WHERE NOT rejected) AS kept_rows,
       count(*) FILTER (WHERE rejected) AS rejected_rows
FROM orders_flagged GROUP BY run_date
UNION ALL
SELECT 'csv', drop_date, count(*) FILTER (WHERE NOT rejected), count(*) FILTER (WHERE rejected)
FROM drops_flagged GROUP BY drop_date
