WITH
-- with: common_flags
per_channel AS (
  SELECT run_date, 'mysql' AS source_channel,
         sum(n) AS total_rows, sum(valid) AS valid_rows, sum(rej) AS rejected_rows, sum(dropped) AS dropped_rows
  FROM (
    SELECT run_date, count(*) AS n, 0 AS valid, count(*) AS rej, 0 AS dropped FROM orders_flagged WHERE rejected GROUP BY run_date
    UNION ALL
    SELECT run_date, sum(copies), count(*) FILTER (WHERE copies = 1), count(*) FILTER (WHERE copies > 1),
           coalesce(sum(copies - 1) FILTER (WHERE copies > 1), 0)
    FROM orders_keys GROUP BY run_date)
  GROUP BY run_date
  UNION ALL
  SELECT drop_date, 'csv', sum(n), sum(valid), sum(rej), sum(dropped)
  FROM (
    SELECT drop_date, count(*) AS n, 0 AS valid, count(*) AS rej, 0 AS dropped FROM drops_flagged WHERE rejected GROUP BY drop_date
    UNION ALL
    SELECT drop_date, sum(copies), count(*) FILTER (WHERE copies = 1), count(*) FILTER (WHERE copies > 1),
           coalesce(sum(copies - 1) FILTER (WHERE copies > 1), 0)
    FROM drops_keys GROUP BY drop_date)
  GROUP BY drop_date
)
SELECT run_date, source_channel, CAST(total_rows AS BIGINT) AS total_rows, CAST(valid_rows AS BIGINT) AS valid_rows,
       CAST(rejected_rows AS BIGINT) AS rejected_rows, CAST(dropped_rows AS BIGINT) AS dropped_rows
FROM per_channel
UNION ALL
SELECT run_date, NULL, CAST(sum(total_rows) AS BIGINT), CAST(sum(valid_rows) AS BIGINT),
       CAST(sum(rejected_rows) AS BIGINT), CAST(sum(dropped_rows) AS BIGINT)
FROM per_channel GROUP BY run_date
