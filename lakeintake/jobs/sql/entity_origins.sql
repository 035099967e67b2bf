WITH
-- include: entity_settings
SELECT e.nid AS entity_nid, setting['original.name'] AS table_name,
    CASE WHEN contains(setting['src.file.glob'], 'FROM ')
        AND contains(string_split(setting['src.file.glob'], 'FROM ')[-1], '.')
         THEN split_part(string_split(setting['src.file.glob'], 'FROM ')[-1], '.', 1) END AS schema_name,
    schema_name || '.' || table_name AS qualified_name,
    regexp_extract_all(c.prop_value, '//([^:/;]*)', 1)[1] AS host_name,
    regexp_extract_all(c.prop_value, '=([^;]*)', 1)[1] AS database_name,
    string_split(setting['dock.location'], '/')[4] AS dock_source,
    string_split(setting['dock.location'], '/')[5] AS dock_entity
FROM cat_entities e
LEFT JOIN entity_settings ON entity_settings.entity_nid = e.nid
LEFT JOIN cat_properties c ON c.owner_nid = e.source_nid AND c.prop_scope = 'source'
    AND c.prop_name = 'connection.string'
WHERE entity_type = 'EXTERNAL'
