WITH
-- include: held_attributes
,
owners AS (
    SELECT f.nid AS field_nid, unnest(['field', 'entity', 'source']) AS object_level,
        unnest([f.nid, e.nid, s.nid]) AS nid,
        unnest([entity_type, entity_type, if(source_type <> 'INTERNAL', 'EXTERNAL', source_type)]) AS kind
    FROM cat_fields f LEFT JOIN cat_entities e ON e.nid = f.entity_nid LEFT JOIN cat_sources s ON s.nid = e.source_nid
),
pairs AS (
    SELECT parent.object_level, parent, child FROM field_relations
    JOIN owners parent ON parent.field_nid = parent_field_nid
    JOIN owners child ON child.field_nid = child_field_nid AND child.object_level = parent.object_level
),
pushes(object_level, nid, receiver) AS (
    SELECT object_level, nid, nid FROM held
    UNION SELECT object_level, parent.nid, child.nid FROM pairs WHERE parent.kind = 'EXTERNAL'
    UNION SELECT object_level, child.nid, parent.nid FROM pairs WHERE child.kind = 'INTERNAL'
),
offers AS (
    SELECT object_level, receiver AS nid, attr_name, new_value, edit_seq
    FROM metadata_edits JOIN held USING (object_level, nid, attr_name) JOIN pushes USING (object_level, nid)
    WHERE old_value IS DISTINCT FROM new_value
)
SELECT object_level, nid, attr_name, old_value, new_value, edit_seq
FROM offers JOIN held USING (object_level, nid, attr_name) WHERE old_value IS DISTINCT FROM new_value
QUALIFY edit_seq = max(edit_seq) OVER (PARTITION BY object_level, nid, attr_name)
