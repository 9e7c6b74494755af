-- The five newest commits of the raw table.
SELECT version, timestamp, operation, operation_metrics.num_output_rows AS num_output_rows
FROM bronze_history ORDER BY version DESC LIMIT 5
