-- Offset range, gaps and time range per topic partition.
SELECT topic, partition, count(*)::BIGINT AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM order_messages GROUP BY topic, partition
