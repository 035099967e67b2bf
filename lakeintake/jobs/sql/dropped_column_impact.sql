WITH RECURSIVE
-- include: scans
,
-- include: field_links
,
links AS (FROM field_links),
starts AS (
    SELECT f.nid AS origin, f.nid AS node
    FROM cat_fields f JOIN cat_entities e ON e.nid = f.entity_nid JOIN newest_scans n USING (source_nid)
    ANTI JOIN scan_columns c ON c.scan_id = n.scan_id AND c.entity_name = e.sname AND c.field_name = f.sname
),
-- include: paths
SELECT origin AS dropped_field_nid, node AS affected_field_nid, entity_nid AS affected_entity_nid, hops
FROM paths JOIN cat_fields ON nid = node
