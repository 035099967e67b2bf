WITH
-- include: scans
SELECT t.source_nid, entity_name, s.sname AS source_name, scan_id,
    coalesce(list(field_name ORDER BY place) FILTER (place IS NOT NULL), []) AS field_names
FROM scan_tables t
JOIN newest_scans USING (scan_id)
JOIN cat_sources s ON s.nid = t.source_nid
LEFT JOIN scan_columns USING (scan_id, entity_name)
WHERE NOT EXISTS (FROM cat_entities e WHERE e.source_nid = t.source_nid AND e.sname = t.entity_name)
GROUP BY ALL
