-- All-time figures per category from the window table, highest revenue first.
SELECT category, sum(total_revenue) AS total_revenue, sum(order_count)::BIGINT AS total_orders,
       avg(avg_order_value) AS avg_order_value,
       sum(total_revenue) / sum(order_count) AS weighted_avg_order_value
FROM silver_windows GROUP BY category ORDER BY total_revenue DESC NULLS LAST, category
