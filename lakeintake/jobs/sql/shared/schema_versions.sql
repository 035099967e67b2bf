-- include: csv_lines
,
-- include: layouts
,
deliveries AS (
    SELECT entity_nid, delivery_key, count(*) FILTER (framing IS NULL) AS record_count,
        first(field_values ORDER BY file_name) FILTER (line_no = 1 AND field_values IS NOT NULL) AS header
    FROM csv_lines GROUP BY ALL HAVING header IS NOT NULL
),
compared AS (
    SELECT deliveries.*, sname,
        header IS DISTINCT FROM coalesce(lag(header) OVER (PARTITION BY entity_nid ORDER BY delivery_key), names)
            AS reloaded
    FROM deliveries JOIN cat_entities ON nid = entity_nid LEFT JOIN layouts USING (entity_nid)
),
versioned AS (
    SELECT *, (1 + count(*) FILTER (reloaded) OVER (PARTITION BY entity_nid ORDER BY delivery_key))::INTEGER
        AS schema_version,
        count(*) FILTER (reloaded) OVER (PARTITION BY entity_nid, delivery_key[:8] ORDER BY delivery_key)
            AS change_of_day
    FROM compared
)
