SELECT quantity,
       CASE WHEN quantity <> -2147483648 THEN abs(quantity) END AS repaired_quantity,
       quantity < 0 AS was_negative
FROM (SELECT DISTINCT quantity FROM order_extract)
