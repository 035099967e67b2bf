WITH
-- include: current_orders
,
loads AS (
    SELECT *, concat(load_status, chr(10), info_message) AS words,
        contains(words, 'expected header patternString') AS schema_change,
        NOT schema_change AND contains(words, 'FAILED') AS failed,
        NOT schema_change AND NOT failed AND load_status = 'FINISHED' AS finished
    FROM current_orders WHERE load_type = 'DATA' AND source_nid IS NOT NULL
)
SELECT source_nid, strftime(epoch_ms(load_time), '%Y%m') AS load_month, count(*) AS load_count,
    count(*) FILTER (schema_change) AS schema_change_count, count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (finished) AS finished_count,
    coalesce(sum(record_count) FILTER (finished), 0)::BIGINT AS record_total,
    coalesce(sum(coalesce(bad_count, 0) + coalesce(ugly_count, 0)) FILTER (finished), 0)::BIGINT AS reject_total,
    reject_total / nullif(record_total, 0) AS reject_share,
    median(end_time - start_time) FILTER (finished AND end_time >= start_time) AS median_ms
FROM loads GROUP BY 1, 2
