-- Orders per non-null status and its share, largest first.
SELECT status, count(*)::BIGINT AS orders, count(*) / sum(count(*)) OVER () AS share
FROM bronze_orders WHERE status IS NOT NULL
GROUP BY status ORDER BY orders DESC, status
