-- Headline figures as display text.
WITH k AS (
  SELECT coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS r,
         count(*)::BIGINT AS n,
         avg(amount) FILTER (WHERE NOT isnan(amount)) AS a,
         count(DISTINCT category)::BIGINT AS c
  FROM bronze_orders)
SELECT '$' || format('{:,.2f}', r) AS total_revenue,
       format('{:,d}', n) AS total_orders,
       CASE WHEN a IS NULL OR isnan(a) THEN '$nan' ELSE '$' || format('{:.2f}', a) END AS avg_order_value,
       c::VARCHAR AS active_categories
FROM k
