WITH
-- include: csv_lines
,
-- include: layouts
,
inputs AS (
    SELECT entity_nid, count(*) FILTER (framing IS NULL) AS records,
        bool_or(line_no = 1 AND (field_values IS NULL OR field_values IS DISTINCT FROM names)) AS drifted
    FROM (FROM csv_lines QUALIFY delivery_key = max(delivery_key) OVER (PARTITION BY entity_nid))
    LEFT JOIN layouts USING (entity_nid) GROUP BY ALL
)
SELECT e.nid AS entity_nid, source_nid, s.sname || '.' || e.sname || '.20250101000000' AS delivery_id,
    CASE WHEN records IS NULL THEN 'NO_DATA' WHEN drifted THEN 'FAILED_SCHEMA_CHANGE'
        ELSE 'FINISHED' END AS load_status,
    if(NOT drifted, records, 0) AS record_count
FROM cat_entities e JOIN cat_sources s ON s.nid = source_nid LEFT JOIN inputs ON inputs.entity_nid = e.nid
WHERE source_type <> 'INTERNAL'
