-- Orders per (category, status) and the share within the category.
SELECT category, status, count(*)::BIGINT AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM bronze_orders WHERE category IS NOT NULL AND status IS NOT NULL
GROUP BY category, status
