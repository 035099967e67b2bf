WITH
-- include: entity_settings
,
wanted AS (
    SELECT entity_nid, setting, unnest(map_entries(MAP {
        'record.layout': 'PARQUET', 'conn.sqoop.mappers.count': '1', 'sqoop.incremental': 'append',
        'sqoop.last-value': '2',
        'sqoop.fields-terminated-by': '\001', 'sqoop.map-column-java': 'ACCOUNT_IDENTIFIER=String',
        'sqoop.append': '', 'sqoop.as-parquetfile': '', 'sqoop.hive-drop-import-delims': '',
        'sqoop.check-column': (SELECT first(sname ORDER BY field_position, nid) FROM cat_fields f
            WHERE f.entity_nid = s.entity_nid),
        'sqoop.query': setting['src.file.glob'] || ' WHERE $CONDITIONS'
    })) AS entry
    FROM entity_settings s WHERE setting['conn.name'] = 'bulk_ingest' AND entity_nid IN (SELECT nid FROM cat_entities)
)
SELECT entity_nid, entry.key AS prop_name, entry.value AS prop_value, setting[entry.key] AS old_value,
    map_contains(setting, entry.key) AS existed
FROM wanted WHERE entry.value IS NOT NULL
