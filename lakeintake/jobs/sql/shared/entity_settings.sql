entity_settings AS (
    SELECT owner_nid AS entity_nid, map_from_entries(list((prop_name, prop_value))) AS setting
    FROM cat_properties WHERE prop_scope = 'entity' GROUP BY ALL
)
