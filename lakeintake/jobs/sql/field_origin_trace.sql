WITH RECURSIVE
-- include: field_links
,
links AS (FROM field_links),
starts AS (SELECT src AS origin, src AS node FROM links WHERE src NOT IN (SELECT dst FROM links)),
-- include: paths
SELECT node AS field_nid, origin AS origin_nid, hops, entity_nid AS origin_entity_nid, sname AS origin_name
FROM paths JOIN cat_fields ON nid = origin WHERE hops > 0
