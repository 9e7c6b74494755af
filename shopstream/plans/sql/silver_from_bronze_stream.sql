-- Closed windows of a 10-second-batch append stream over the raw table, late rows dropped.
WITH r AS (
  SELECT *, to_timestamp(floor(epoch_us(kafka_ingest_time) / 10000000) * 10) AS bs,
         to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS ws
  FROM bronze_orders),
b AS (SELECT bs, max(event_time) AS bmax FROM r GROUP BY bs),
g AS (SELECT bs, max(bmax) OVER (ORDER BY bs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM b),
p AS (SELECT bs, lag(g, 2) OVER (ORDER BY bs) AS g_prev2 FROM g),
t AS (
  SELECT r.* FROM r JOIN p USING (bs)
  WHERE r.event_time IS NOT NULL
    AND NOT coalesce(r.ws + INTERVAL 1 MINUTE <= p.g_prev2 - INTERVAL 2 MINUTE, false))
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, category,
       sum(amount) AS total_revenue, count(*)::BIGINT AS order_count, avg(amount) AS avg_order_value,
       max(amount) AS max_order_value, sum(quantity)::BIGINT AS total_units_sold
FROM t GROUP BY ws, category
HAVING ws + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM bronze_orders) - INTERVAL 2 MINUTE
