layouts AS (
    SELECT entity_nid, count(*) AS field_count,
        list(nid ORDER BY field_position, nid) AS nids,
        list(sname ORDER BY field_position, nid) AS names,
        list(data_type ORDER BY field_position, nid) AS types
    FROM cat_fields GROUP BY ALL
)
