-- Rows of the raw table, repeats included.
SELECT count(*)::BIGINT AS total_records FROM bronze_orders
