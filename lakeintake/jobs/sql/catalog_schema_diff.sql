WITH
-- include: scans
,
compared AS (
    SELECT nid AS entity_nid, scan_id, sname AS entity_name FROM cat_entities JOIN newest_scans USING (source_nid)
),
present AS (FROM compared SEMI JOIN scan_tables USING (scan_id, entity_name)),
registered AS (
    SELECT entity_nid, sname AS field_name, data_type AS catalog_type, nid FROM cat_fields
    JOIN present USING (entity_nid)
    QUALIFY nid = min(nid) OVER (PARTITION BY entity_nid, sname)
),
scanned AS (
    SELECT entity_nid, field_name, data_type AS scanned_type, place FROM present
    JOIN scan_columns USING (scan_id, entity_name)
)
SELECT entity_nid,
    CASE WHEN nid IS NULL THEN 'column_added' WHEN place IS NULL THEN 'column_dropped'
        ELSE 'type_changed' END AS change_kind,
    field_name, catalog_type, scanned_type
FROM registered FULL JOIN scanned USING (entity_nid, field_name)
WHERE nid IS NULL OR place IS NULL OR catalog_type IS DISTINCT FROM scanned_type
UNION ALL
SELECT entity_nid, 'table_dropped', '', NULL, NULL FROM compared ANTI JOIN present USING (entity_nid)
