-- The 20 newest window rows.
SELECT * FROM silver_windows
ORDER BY window_start DESC, category NULLS FIRST, order_count NULLS FIRST, total_revenue NULLS FIRST
LIMIT 20
