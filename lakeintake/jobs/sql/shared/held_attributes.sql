held AS (
    SELECT 'source' AS object_level, nid, attr_name, old_value
    FROM cat_sources UNPIVOT INCLUDE NULLS (old_value FOR attr_name IN (business_name, business_desc))
    UNION ALL SELECT 'entity', nid, attr_name, old_value
    FROM cat_entities UNPIVOT INCLUDE NULLS (old_value FOR attr_name IN (business_name, business_desc, full_name))
    UNION ALL SELECT 'field', nid, attr_name, old_value
    FROM cat_fields UNPIVOT INCLUDE NULLS (old_value FOR attr_name IN (business_name, business_desc, technical_desc))
)
