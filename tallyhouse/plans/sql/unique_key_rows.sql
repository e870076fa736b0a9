WITH
-- with: common_flags
done AS (SELECT 1)
SELECT * FROM orders_valid
