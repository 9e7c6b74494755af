-- Revenue per non-null category, smallest first.
SELECT category, coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS total_revenue
FROM bronze_orders WHERE category IS NOT NULL
GROUP BY category ORDER BY total_revenue, category
