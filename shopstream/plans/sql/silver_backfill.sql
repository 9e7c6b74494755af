-- One-minute windows the 2-minute watermark after the latest event time would have closed.
WITH w AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start,
         to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 + 60) AS window_end,
         category, sum(amount) AS total_revenue, count(*)::BIGINT AS order_count,
         avg(amount) AS avg_order_value, max(amount) AS max_order_value,
         sum(quantity)::BIGINT AS total_units_sold
  FROM bronze_orders WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM w
WHERE window_end <= (SELECT max(event_time) FROM bronze_orders) - INTERVAL 2 MINUTE
