-- Orders breaking the catalog, with the first rule broken.
SELECT * FROM (
  SELECT b.order_id, b.product, b.category, b.amount,
         CASE WHEN c.product IS NULL THEN 'unknown_product'
              WHEN b.category IS DISTINCT FROM c.category THEN 'category_mismatch'
              WHEN b.amount IS NULL OR isnan(b.amount) OR b.amount < c.min_amount OR b.amount > c.max_amount
                THEN 'bad_amount' END AS reason
  FROM bronze_orders b LEFT JOIN product_catalog c ON b.product = c.product)
WHERE reason IS NOT NULL
