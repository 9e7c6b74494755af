-- Orders, distinct buyers and the busiest buyer's share per UTC ingest day.
WITH b AS (SELECT CAST(kafka_ingest_time AT TIME ZONE 'UTC' AS DATE) AS day, user_id FROM bronze_orders),
t AS (SELECT day, count(*)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS users FROM b GROUP BY day),
u AS (SELECT day, user_id, count(*)::BIGINT AS n FROM b WHERE user_id IS NOT NULL GROUP BY day, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, user_id) AS rk FROM u)
SELECT t.day, t.orders, t.users, r.user_id AS top_user_id, r.n AS top_user_orders,
       r.n / t.orders AS top_user_share
FROM t LEFT JOIN r ON t.day = r.day AND r.rk = 1
