SELECT * FROM order_extract
WHERE order_id IS NULL OR customer_id IS NULL OR product_name IS NULL OR region IS NULL
