-- Row counts of the raw table, the window table and a table that does not exist.
SELECT 'bronze_orders' AS name, count(*)::BIGINT AS rows FROM bronze_orders
UNION ALL
SELECT 'silver_windows', count(*)::BIGINT FROM silver_windows
UNION ALL
SELECT 'missing', 0::BIGINT
