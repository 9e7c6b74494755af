-- Rows holding their category's newest window start.
SELECT s.* FROM silver_windows s
JOIN (SELECT category, max(window_start) AS newest FROM silver_windows GROUP BY category) n
  ON s.category IS NOT DISTINCT FROM n.category AND s.window_start = n.newest
