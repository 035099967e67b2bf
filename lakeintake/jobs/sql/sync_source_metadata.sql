WITH RECURSIVE
edits AS (FROM metadata_edits WHERE object_level = 'source'),
held AS (FROM cat_sources UNPIVOT INCLUDE NULLS (old_value FOR attr_name IN (business_name, business_desc))),
owners AS (
    SELECT f.nid AS field_nid, s.nid, source_type
    FROM cat_fields f JOIN cat_entities e ON e.nid = f.entity_nid JOIN cat_sources s ON s.nid = e.source_nid
),
pairs AS (
    SELECT parent, child FROM field_relations
    JOIN owners parent ON parent.field_nid = parent_field_nid JOIN owners child ON child.field_nid = child_field_nid
),
pushes(src, dst) AS (
    SELECT parent.nid, child.nid FROM pairs WHERE parent.source_type <> 'INTERNAL'
    UNION SELECT child.nid, parent.nid FROM pairs WHERE child.source_type = 'INTERNAL'
),
-- include: cascade
