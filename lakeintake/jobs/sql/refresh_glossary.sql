WITH changes AS (
-- include: field_changes
),
states AS (
    SELECT false AS is_new, entity_nid, sname, business_name, business_desc FROM cat_fields
    UNION ALL
    SELECT true, entity_nid, sname,
        if(n.nid IS NULL, business_name, n.new_value), if(d.nid IS NULL, business_desc, d.new_value)
    FROM cat_fields f
    LEFT JOIN changes n ON n.nid = f.nid AND n.attr_name = 'business_name'
    LEFT JOIN changes d ON d.nid = f.nid AND d.attr_name = 'business_desc'
),
documents AS (
    SELECT DISTINCT is_new, f.business_name,
        trim(e.sname, ' ') || '.' || trim(f.sname, ' ') || ' - ' || regexp_replace(f.business_desc, '[\r\n]+', ' ', 'g')
            AS short_description
    FROM states f JOIN cat_entities e ON e.nid = f.entity_nid
    WHERE regexp_matches(f.business_name, '[^ ]') AND f.business_desc IS NOT NULL
)
SELECT replace(business_name, ' ', '') AS name, short_description,
    count(*) FILTER (NOT is_new) AS documents_before, count(*) FILTER (is_new) AS documents_after,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'kept' ELSE 'withdrawn' END AS term_state
FROM documents GROUP BY 1, 2
