-- Orders, revenue and units per UTC event hour and category.
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour, category,
       count(*)::BIGINT AS orders,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS revenue,
       sum(quantity)::BIGINT AS units
FROM bronze_orders WHERE event_time IS NOT NULL GROUP BY 1, 2
