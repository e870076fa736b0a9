WITH
arrived AS (
  SELECT 'mysql' AS source_channel, run_date FROM order_extract
  UNION ALL SELECT 'csv', drop_date FROM file_drop
),
days AS (
  SELECT c.source_channel, CAST(d.day AS DATE) AS run_date
  FROM (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS day FROM arrived) d,
       (VALUES ('mysql'), ('csv')) c(source_channel)
),
counted AS (
  SELECT d.source_channel, d.run_date, count(a.run_date) AS rows
  FROM days d LEFT JOIN arrived a ON a.source_channel = d.source_channel AND a.run_date = d.run_date
  GROUP BY d.source_channel, d.run_date
),
usual AS (
  SELECT c.source_channel, c.run_date, c.rows, CAST(median(b.rows) AS DOUBLE) AS usual_rows
  FROM counted c LEFT JOIN counted b
    ON b.source_channel = c.source_channel AND b.rows > 0 AND b.run_date BETWEEN c.run_date - 28 AND c.run_date - 1
  GROUP BY c.source_channel, c.run_date, c.rows
)
SELECT *, CASE WHEN rows = 0 THEN 'missing' WHEN rows * 2 < usual_rows THEN 'low' WHEN rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM usual
