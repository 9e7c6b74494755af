-- Copies of an order message merged; category spelled as in the catalog.
WITH merged AS (
  SELECT order_id, user_id, product, category, amount, quantity, status, "timestamp", event_time,
         min(kafka_ingest_time) AS first_ingest, count(*)::BIGINT AS copies
  FROM bronze_orders GROUP BY ALL
), spelled AS (
  SELECT DISTINCT category AS known,
         translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM product_catalog
)
SELECT order_id, user_id, product,
       coalesce((SELECT min(known) FROM spelled WHERE known = m.category),
                (SELECT min(known) FROM spelled
                 WHERE plain = translate(trim(m.category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
                m.category) AS category,
       amount, quantity, status, "timestamp", event_time, first_ingest, copies
FROM merged m
