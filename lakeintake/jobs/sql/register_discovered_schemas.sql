WITH
-- include: scans
SELECT db_schema AS source_name, entity_name,
    count(place) OVER (PARTITION BY scan_id, entity_name ORDER BY place)::INTEGER AS field_position,
    field_name, data_type, 'PARQUET' AS stored_format
FROM scan_tables LEFT JOIN scan_columns USING (scan_id, entity_name)
WHERE scan_id IN (SELECT max(scan_id) FROM discovered_schemas WHERE source_nid IS NULL GROUP BY db_schema)
  AND entity_name NOT IN ('table1', 'view3', 'table3')
