-- Orders per category and event day, and how many a later event cancels.
WITH seen AS (
  SELECT category, (event_time AT TIME ZONE 'UTC')::DATE AS day, order_id, min(kafka_ingest_time) AS first_seen
  FROM bronze_orders GROUP BY ALL
), flagged AS (
  SELECT category, day, EXISTS (SELECT 1 FROM order_status_events e WHERE e.order_id = s.order_id
                                AND e.status = 'cancelled' AND e.kafka_ingest_time > s.first_seen) AS cancelled
  FROM seen s
)
SELECT category, day, count(*)::BIGINT AS orders, count(*) FILTER (cancelled)::BIGINT AS cancelled_orders,
       count(*) FILTER (cancelled) / count(*) AS refund_rate
FROM flagged GROUP BY category, day
