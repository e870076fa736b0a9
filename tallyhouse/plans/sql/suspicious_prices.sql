WITH
-- with: common_sales
usual AS (
  -- Twice the median, which is exact in cents.
  SELECT product_name, min(unit_price) + max(unit_price) AS twice FROM (
    SELECT product_name, unit_price, row_number() OVER (PARTITION BY product_name ORDER BY unit_price) AS rn,
           count(*) OVER (PARTITION BY product_name) AS n
    FROM sales WHERE unit_price > 0)
  WHERE rn IN ((n + 1) // 2, n // 2 + 1) GROUP BY product_name
)
SELECT s.run_date, s.source_channel, s.txn_id, s.product_name, s.unit_price, CAST(u.twice AS DOUBLE) / 2 AS usual_price,
       CAST(CAST(s.quantity AS DECIMAL(10,0)) * (2 * s.unit_price - u.twice) AS DOUBLE) / 2 AS revenue_effect
FROM sales s LEFT JOIN usual u ON u.product_name = s.product_name
WHERE s.product_name IS NOT NULL AND (s.unit_price <= 0 OR 2 * s.unit_price > 3 * u.twice OR 6 * s.unit_price < u.twice)
