SELECT s.nid AS source_nid, s.sname AS source_name, count(DISTINCT e.nid) AS entity_count, count(f.nid) AS field_count,
    count(*) FILTER (trim(f.business_name, ' ') <> '') AS named_count,
    count(*) FILTER (trim(f.business_desc, ' ') <> '') AS described_count,
    count(*) FILTER (trim(f.business_name, ' ') <> '' AND trim(f.business_desc, ' ') <> '') AS documented_count,
    count(linked.nid) AS linked_count,
    documented_count / nullif(field_count, 0) AS documented_share
FROM cat_sources s
LEFT JOIN cat_entities e ON e.source_nid = s.nid
LEFT JOIN cat_fields f ON f.entity_nid = e.nid
LEFT JOIN (SELECT parent_field_nid AS nid FROM field_relations UNION SELECT child_field_nid FROM field_relations) linked
    ON linked.nid = f.nid
GROUP BY 1, 2
