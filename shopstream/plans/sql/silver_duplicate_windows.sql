-- (window, category) keys stored on more than one row.
SELECT window_start, category, count(*)::BIGINT AS rows,
       count(DISTINCT row(window_start, window_end, category, total_revenue, order_count, avg_order_value,
                          max_order_value, total_units_sold))::BIGINT AS distinct_rows,
       sum(order_count)::BIGINT AS order_count
FROM silver_windows GROUP BY window_start, category HAVING count(*) > 1
