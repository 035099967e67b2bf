field_links AS (
    SELECT parent_field_nid AS src, child_field_nid AS dst, relation_info
    FROM field_relations
    WHERE src <> dst AND src IN (SELECT nid FROM cat_fields) AND dst IN (SELECT nid FROM cat_fields)
)
