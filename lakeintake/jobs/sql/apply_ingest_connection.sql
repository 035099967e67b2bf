WITH
-- include: entity_settings
,
chosen AS (
    SELECT e.nid AS entity_nid FROM cat_entities e JOIN cat_sources s ON s.nid = e.source_nid
    WHERE source_type = 'JDBC_SOURCE'
),
queries AS (
    SELECT entity_nid, setting['original.name'] AS table_name, string_split(setting['src.file.glob'], 'FROM ') AS pieces
    FROM chosen JOIN entity_settings USING (entity_nid)
),
wanted AS (
    SELECT entity_nid, unnest(['conn.name', 'default.field.allow.non.ascii.chars', 'enable.archiving']) AS prop_name,
        unnest(['bulk_ingest', 'true', 'false']) AS new_value
    FROM chosen
    UNION ALL
    SELECT entity_nid, 'conn.sqoop.table.name', split_part(pieces[-1], '.', 1) || '.' || table_name
    FROM queries WHERE len(pieces) > 1 AND contains(pieces[-1], '.') AND table_name IS NOT NULL
),
held AS (
    SELECT entity_nid, prop_name, prop_value AS old_value, prop_scope
    FROM chosen JOIN cat_properties ON owner_nid = entity_nid AND prop_scope = 'entity'
)
SELECT entity_nid, prop_name, coalesce(new_value, old_value) AS prop_value,
    CASE WHEN prop_scope IS NULL THEN 'inserted'
         WHEN prop_value IS DISTINCT FROM old_value THEN 'updated' ELSE 'unchanged' END AS action
FROM wanted FULL JOIN held USING (entity_nid, prop_name)
