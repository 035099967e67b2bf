WITH RECURSIVE
edits AS (FROM metadata_edits WHERE object_level = 'entity'),
held AS (
    FROM cat_entities UNPIVOT INCLUDE NULLS (old_value FOR attr_name IN (business_name, business_desc, full_name))
),
owners AS (SELECT f.nid AS field_nid, e.nid, entity_type FROM cat_fields f JOIN cat_entities e ON e.nid = f.entity_nid),
pairs AS (
    SELECT parent, child FROM field_relations
    JOIN owners parent ON parent.field_nid = parent_field_nid JOIN owners child ON child.field_nid = child_field_nid
),
pushes(src, dst) AS (
    SELECT parent.nid, child.nid FROM pairs WHERE parent.entity_type = 'EXTERNAL'
    UNION SELECT child.nid, parent.nid FROM pairs WHERE child.entity_type = 'INTERNAL'
),
-- include: cascade
