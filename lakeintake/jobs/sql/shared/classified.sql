-- include: cells
,
complete AS (
    SELECT entity_nid, delivery_key, file_name, line_no,
        coalesce(list(field_name ORDER BY place) FILTER (NOT fits), []) AS unfit
    FROM cells GROUP BY ALL
),
classified AS (
    SELECT entity_nid, delivery_key, file_name, line_no,
        CASE WHEN framing IS NOT NULL THEN 'chaff' WHEN unfit IS NULL THEN 'bad'
             WHEN len(unfit) > 0 THEN 'ugly' ELSE 'good' END AS record_class,
        CASE WHEN framing IS NOT NULL THEN framing WHEN strlen(line_text) > 262144 THEN 'size'
             WHEN field_values IS NULL THEN 'quoting' WHEN unfit IS NULL THEN 'field_count'
             WHEN len(unfit) > 0 THEN 'type' END AS reason,
        coalesce(unfit, []) AS unfit_fields
    FROM csv_lines LEFT JOIN complete USING (entity_nid, delivery_key, file_name, line_no)
)
