WITH
-- include: schema_versions
SELECT v.entity_nid, v.delivery_key, v.schema_version,
    concat_ws('_', v.sname, successor.delivery_key[:8], nullif(successor.change_of_day, 1)) AS table_name, v.reloaded,
    v.record_count
FROM versioned v
LEFT JOIN (FROM versioned WHERE reloaded) successor
    ON successor.entity_nid = v.entity_nid AND successor.schema_version = v.schema_version + 1
