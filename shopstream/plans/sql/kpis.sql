-- Headline figures; NaN and null amounts do not count.
SELECT coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS total_revenue,
       count(*)::BIGINT AS total_orders,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_order_value,
       count(DISTINCT category)::BIGINT AS active_categories
FROM bronze_orders
