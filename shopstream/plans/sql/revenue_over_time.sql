-- Revenue per window start, oldest first.
SELECT window_start, coalesce(sum(total_revenue) FILTER (WHERE NOT isnan(total_revenue)), 0)::DOUBLE
         AS total_revenue
FROM silver_windows GROUP BY window_start ORDER BY window_start
