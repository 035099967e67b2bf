WITH pointers(table_name, column_name, missing_from, missing_nid) AS (
    SELECT 'cat_entities', 'source_nid', 'cat_sources', source_nid FROM cat_entities
    UNION ALL SELECT 'cat_fields', 'entity_nid', 'cat_entities', entity_nid FROM cat_fields
    UNION ALL SELECT 'field_relations', 'parent_field_nid', 'cat_fields', parent_field_nid FROM field_relations
    UNION ALL SELECT 'field_relations', 'child_field_nid', 'cat_fields', child_field_nid FROM field_relations
    UNION ALL SELECT 'cat_properties', 'owner_nid', if(prop_scope = 'source', 'cat_sources', 'cat_entities'), owner_nid
    FROM cat_properties WHERE prop_scope IN ('source', 'entity')
),
objects(missing_from, missing_nid) AS (
    SELECT 'cat_sources', nid FROM cat_sources
    UNION ALL SELECT 'cat_entities', nid FROM cat_entities
    UNION ALL SELECT 'cat_fields', nid FROM cat_fields
)
SELECT *, count(*) AS row_count FROM pointers ANTI JOIN objects USING (missing_from, missing_nid) GROUP BY ALL
