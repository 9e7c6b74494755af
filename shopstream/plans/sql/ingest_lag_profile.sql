-- Per UTC ingest hour: rows, rows without event time, late and ahead rows, largest lag.
WITH r AS (
  SELECT to_timestamp(floor(epoch_us(kafka_ingest_time) / 3600000000) * 3600) AS hour, event_time,
         kafka_ingest_time, (epoch_us(kafka_ingest_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM bronze_orders)
SELECT hour, count(*)::BIGINT AS rows, count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS no_event_time,
       count(*) FILTER (WHERE lag > 120)::BIGINT AS late_rows,
       count(*) FILTER (WHERE event_time > kafka_ingest_time)::BIGINT AS ahead_rows,
       max(lag)::DOUBLE AS max_lag_seconds
FROM r GROUP BY hour
