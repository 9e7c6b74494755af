-- Pairs of products with common buyers.
WITH bought AS (
  SELECT DISTINCT user_id, product FROM bronze_orders WHERE user_id IS NOT NULL AND product IS NOT NULL
), single AS (
  SELECT product, count(*) AS buyers FROM bought GROUP BY product
), pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, pairs.buyers::BIGINT AS buyers, x.buyers::BIGINT AS buyers_a, y.buyers::BIGINT AS buyers_b
FROM pairs JOIN single x ON x.product = product_a JOIN single y ON y.product = product_b
