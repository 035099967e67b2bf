WITH terms AS (
    SELECT replace(business_name, ' ', '') AS term_name, business_name, entity_nid,
        regexp_replace(business_desc, '[\r\n]+', ' ', 'g') AS definition
    FROM cat_fields
    WHERE term_name <> '' AND business_desc IS NOT NULL AND entity_nid IN (SELECT nid FROM cat_entities)
)
SELECT term_name, count(*) AS field_count, count(DISTINCT entity_nid) AS entity_count,
    count(DISTINCT business_name) AS spelling_count, count(DISTINCT definition) AS definition_count,
    first(definition ORDER BY uses DESC, definition) AS top_definition
FROM (SELECT *, count(*) OVER (PARTITION BY term_name, definition) AS uses FROM terms)
GROUP BY ALL HAVING definition_count > 1
