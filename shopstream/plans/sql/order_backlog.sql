-- Every order is looked up on every day, in its newest event and its newest row so far.
WITH stored AS (
    SELECT order_id, kafka_ingest_time AS moment, status, CAST(kafka_ingest_time AS DATE) AS day FROM bronze_orders
), orders AS (
    SELECT order_id, min(day) AS first FROM stored GROUP BY order_id
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM stored
), event AS (
    SELECT order_id, CAST(kafka_ingest_time AS DATE) AS day, max({'moment': kafka_ingest_time, 'status': encode(status)}) AS newest
    FROM order_status_events WHERE status IS NOT NULL GROUP BY ALL
), newest_row AS (
    SELECT order_id, day, max({'moment': moment, 'status': encode(status)}) AS newest FROM stored WHERE status IS NOT NULL GROUP BY ALL
), standing AS (
    SELECT d.day, o.order_id FROM days d JOIN orders o ON o.first <= d.day
)
SELECT s.day, decode(coalesce(e.newest.status, r.newest.status)) AS status, count(*) AS orders
FROM standing s
ASOF LEFT JOIN event e ON s.order_id = e.order_id AND s.day >= e.day
ASOF LEFT JOIN newest_row r ON s.order_id = r.order_id AND s.day >= r.day
GROUP BY ALL
