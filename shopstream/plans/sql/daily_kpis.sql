-- Headline figures per UTC day of event time (null day for rows without one).
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS total_revenue,
       count(*)::BIGINT AS total_orders,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_order_value,
       count(DISTINCT category)::BIGINT AS active_categories
FROM bronze_orders GROUP BY 1
