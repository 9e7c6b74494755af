-- Orders, units and revenue per product beside its catalog category.
WITH p AS (
  SELECT product, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
         coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)::DOUBLE AS revenue,
         count(DISTINCT category)::BIGINT AS categories_sent
  FROM bronze_orders WHERE product IS NOT NULL GROUP BY product)
SELECT p.product, c.category AS catalog_category, c.product IS NOT NULL AS in_catalog,
       p.orders, p.units, p.revenue, p.categories_sent
FROM p LEFT JOIN product_catalog c ON p.product = c.product
