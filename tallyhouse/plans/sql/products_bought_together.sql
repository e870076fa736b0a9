WITH
-- with: common_sales
bought AS (
  SELECT DISTINCT customer_id, txn_date, product_name FROM sales
  WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND product_name IS NOT NULL
),
single AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, txn_date FROM bought)),
pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets
  FROM bought a JOIN bought b USING (customer_id, txn_date) WHERE a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, baskets,
       CAST(baskets AS DOUBLE) * (SELECT n FROM total) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN single x ON x.product_name = product_a JOIN single y ON y.product_name = product_b
