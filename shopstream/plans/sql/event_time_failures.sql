-- Non-null event-time texts that are not ISO-8601 date-times, with row counts.
SELECT timestamp, count(*)::BIGINT AS rows FROM bronze_orders
WHERE timestamp IS NOT NULL AND NOT coalesce(
  regexp_full_match(timestamp,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
  AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL, false)
GROUP BY timestamp
