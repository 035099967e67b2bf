SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(DISTINCT offset_no) AS message_count, count(*) - message_count AS redelivered_count,
    count(*) FILTER (gap > 0) AS gap_count, last_offset - first_offset + 1 - message_count AS missing_count,
    greatest(max(gap), 0) AS largest_gap
FROM (SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1 AS gap
    FROM topic_messages)
GROUP BY 1, 2
