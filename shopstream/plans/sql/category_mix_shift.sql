-- Daily revenue share per category and its change from the category's previous day with sales.
WITH d AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, category,
         coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS revenue
  FROM bronze_orders WHERE event_time IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT day, category, revenue,
         CASE WHEN sum(revenue) OVER (PARTITION BY day) <> 0
              THEN revenue / sum(revenue) OVER (PARTITION BY day) END AS share
  FROM d)
SELECT day, category, revenue, share,
       share - lag(share) OVER (PARTITION BY category ORDER BY day) AS share_change
FROM s
