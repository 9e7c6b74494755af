-- The 20 newest orders by event time, null times last.
SELECT order_id, product, category, amount, quantity, status, event_time FROM bronze_orders
ORDER BY event_time DESC NULLS LAST, order_id NULLS FIRST, product NULLS FIRST, category NULLS FIRST,
         amount NULLS FIRST, quantity NULLS FIRST, status NULLS FIRST
LIMIT 20
