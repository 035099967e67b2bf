WITH RECURSIVE
edits AS (FROM metadata_edits WHERE object_level = 'field'),
held AS (
    FROM cat_fields UNPIVOT INCLUDE NULLS (old_value FOR attr_name IN (business_name, business_desc, technical_desc))
),
typed AS (SELECT f.nid, entity_type FROM cat_fields f JOIN cat_entities e ON e.nid = f.entity_nid),
pushes(src, dst) AS (
    SELECT nid, child_field_nid FROM field_relations JOIN typed ON nid = parent_field_nid WHERE entity_type = 'EXTERNAL'
    UNION
    SELECT nid, parent_field_nid FROM field_relations JOIN typed ON nid = child_field_nid WHERE entity_type = 'INTERNAL'
),
-- include: cascade
