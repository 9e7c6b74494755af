-- Commits, streaming commits and rows appended per UTC day.
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS commits,
       count(*) FILTER (WHERE operation = 'STREAMING UPDATE')::BIGINT AS streaming_commits,
       coalesce(sum(operation_metrics.num_output_rows) FILTER (WHERE operation = 'STREAMING UPDATE'), 0)::BIGINT
         AS rows_appended
FROM bronze_history GROUP BY 1
