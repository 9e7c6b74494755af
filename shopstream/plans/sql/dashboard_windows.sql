-- The 30 newest window rows with money as currency text.
WITH t AS (
  SELECT * FROM silver_windows
  ORDER BY window_start DESC, category NULLS FIRST, order_count NULLS FIRST, total_revenue NULLS FIRST
  LIMIT 30)
SELECT window_start, window_end, category,
       CASE WHEN total_revenue IS NULL OR isnan(total_revenue) THEN '$nan'
            ELSE '$' || format('{:,.2f}', total_revenue) END AS total_revenue,
       order_count,
       CASE WHEN avg_order_value IS NULL OR isnan(avg_order_value) THEN '$nan'
            ELSE '$' || format('{:,.2f}', avg_order_value) END AS avg_order_value,
       CASE WHEN max_order_value IS NULL OR isnan(max_order_value) THEN '$nan'
            ELSE '$' || format('{:,.2f}', max_order_value) END AS max_order_value,
       total_units_sold
FROM t
