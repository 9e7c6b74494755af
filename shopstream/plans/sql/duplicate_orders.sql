-- Order ids on more than one row, with distinct payloads and ingest range.
SELECT order_id, count(*)::BIGINT AS copies,
       count(DISTINCT row(order_id, user_id, product, category, amount, quantity, status, timestamp))::BIGINT
         AS distinct_payloads,
       min(kafka_ingest_time) AS first_ingest, max(kafka_ingest_time) AS last_ingest
FROM bronze_orders GROUP BY order_id HAVING count(*) > 1
