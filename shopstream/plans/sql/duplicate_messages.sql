-- Messages stored at more than one offset of a partition.
SELECT partition, key, value, count(*)::BIGINT AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM order_messages GROUP BY partition, key, value, timestamp HAVING count(*) > 1
