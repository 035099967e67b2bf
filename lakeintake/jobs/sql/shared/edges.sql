edges AS (
    SELECT DISTINCT
        ps.sname AS parent_source_name, pe.sname AS parent_entity_name,
        pf.nid AS parent_field_key, pf.sname AS parent_field_name,
        r.relation_info AS calculation,
        cs.sname AS child_source_name, ce.sname AS child_entity_name,
        cf.nid AS child_field_key, cf.sname AS child_field_name
    FROM field_relations r
    JOIN cat_fields pf ON pf.nid = r.parent_field_nid
    JOIN cat_entities pe ON pe.nid = pf.entity_nid
    JOIN cat_sources ps ON ps.nid = pe.source_nid
    JOIN cat_fields cf ON cf.nid = r.child_field_nid
    JOIN cat_entities ce ON ce.nid = cf.entity_nid
    JOIN cat_sources cs ON cs.nid = ce.source_nid
    WHERE r.relation_info <> ''
),
seeds AS (SELECT DISTINCT sname AS seed_name FROM cat_entities WHERE list_contains(group_names, 'regulatory'))
