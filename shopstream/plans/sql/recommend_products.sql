WITH bought AS (
    SELECT DISTINCT user_id, product FROM bronze_orders WHERE user_id IS NOT NULL AND product IS NOT NULL
), buyers AS (
    SELECT product, count(*) AS n FROM bought GROUP BY product
), ratio AS (
    SELECT a.product AS q, b.product AS candidate, count(*) / any_value(n.n) AS score
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product <> b.product JOIN buyers n ON n.product = a.product
    WHERE b.product IN (SELECT product FROM product_catalog) GROUP BY ALL
), scored AS (
    SELECT x.user_id, r.candidate AS product, max(r.score) AS score FROM bought x JOIN ratio r ON r.q = x.product
    WHERE NOT EXISTS (SELECT 1 FROM bought y WHERE y.user_id = x.user_id AND y.product = r.candidate) GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, encode(product)) AS INTEGER) AS rank, product, score
FROM scored QUALIFY rank <= 5
