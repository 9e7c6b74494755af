-- The newest event's status of every stored order, else the newest status stored with it.
WITH event AS (
  SELECT order_id, max(row(kafka_ingest_time, status)) AS newest
  FROM order_status_events WHERE status IS NOT NULL GROUP BY order_id
), stored AS (
  SELECT order_id, max(row(kafka_ingest_time, status)) FILTER (status IS NOT NULL) AS newest
  FROM bronze_orders GROUP BY order_id
)
SELECT stored.order_id, coalesce(event.newest[2], stored.newest[2]) AS status,
       coalesce(event.newest[1], stored.newest[1]) AS status_time
FROM stored LEFT JOIN event USING (order_id)
