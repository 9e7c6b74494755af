-- Windows where the stored table and a rebuild from raw orders disagree.
WITH w AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start,
         to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 + 60) AS window_end,
         category, sum(amount) AS revenue, count(*)::BIGINT AS orders
  FROM bronze_orders WHERE event_time IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT * FROM w WHERE window_end <= (SELECT max(event_time) FROM bronze_orders) - INTERVAL 2 MINUTE),
s AS (SELECT window_start, category, sum(order_count)::BIGINT AS orders, sum(total_revenue) AS revenue
      FROM silver_windows GROUP BY window_start, category),
j AS (
  SELECT coalesce(b.window_start, s.window_start) AS window_start,
         CASE WHEN b.window_start IS NOT NULL THEN b.category ELSE s.category END AS category,
         coalesce(b.orders, 0)::BIGINT AS bronze_orders, coalesce(s.orders, 0)::BIGINT AS silver_orders,
         b.revenue AS bronze_revenue, s.revenue AS silver_revenue
  FROM b FULL OUTER JOIN s ON b.window_start = s.window_start AND b.category IS NOT DISTINCT FROM s.category)
SELECT * FROM j
WHERE bronze_orders <> silver_orders
   OR (bronze_revenue IS NULL) <> (silver_revenue IS NULL)
   OR coalesce(isnan(bronze_revenue), false) OR coalesce(isnan(silver_revenue), false)
   OR coalesce(abs(bronze_revenue - silver_revenue) > 0.005, false)
