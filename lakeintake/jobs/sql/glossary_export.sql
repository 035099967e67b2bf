SELECT replace(business_name, ' ', '') AS name, short_description,
    'term' AS _type, 'ACCEPTED' AS status, 'lake_terms' AS parent_category
FROM (
    SELECT f.business_name,
        format('{}.{} - {}', trim(e.sname, ' '), trim(f.sname, ' '),
            regexp_replace(f.business_desc, '[\r\n]+', ' ', 'g'))
            AS short_description
    FROM cat_fields f JOIN cat_entities e ON e.nid = f.entity_nid
    WHERE regexp_matches(f.business_name, '[^ ]') AND f.business_desc IS NOT NULL
    GROUP BY ALL
)
