-- Orders per category in 30 equal-width cent bins shared by all categories.
WITH v AS (
  SELECT category, round(amount * 100)::BIGINT AS c FROM bronze_orders
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND category IS NOT NULL),
b AS (SELECT min(c) AS lo, max(c) AS hi FROM v),
x AS (
  SELECT category, lo, hi,
         CASE WHEN hi = lo THEN 0 ELSE least(29, floor((c - lo) * 30 / (hi - lo)))::INT END AS bin
  FROM v, b)
SELECT category, bin,
       ((lo + bin * (hi - lo) / 30) / 100)::DOUBLE AS bin_start,
       ((lo + (bin + 1) * (hi - lo) / 30) / 100)::DOUBLE AS bin_end,
       count(*)::BIGINT AS orders
FROM x GROUP BY category, bin, lo, hi
