scan_tables AS (
    SELECT scan_id, db_schema, source_nid, entry.entity_name AS entity_name, entry.discovered_fields AS entries
    FROM (SELECT *, unnest(discovered_entities) AS entry, generate_subscripts(discovered_entities, 1) AS place
          FROM discovered_schemas)
    WHERE entry.entity_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id, entry.entity_name ORDER BY place) = 1
),
scan_columns AS (
    SELECT scan_id, entity_name, entry.field_name AS field_name, entry.data_type AS data_type, place
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM scan_tables)
    WHERE entry.field_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id, entity_name, entry.field_name ORDER BY place) = 1
),
newest_scans AS (
    SELECT source_nid, max(scan_id) AS scan_id FROM discovered_schemas WHERE source_nid IS NOT NULL GROUP BY ALL
)
