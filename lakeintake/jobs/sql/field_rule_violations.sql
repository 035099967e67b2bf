WITH
-- include: cells
,
-- include: entity_settings
,
limits AS (
    SELECT entity_nid, setting,
        nullif(try_cast(regexp_extract(setting['default.field.max.legal.char.length'], '^[0-9]{1,9}$') AS INTEGER), 0)
            AS longest,
        nullif(try_cast(regexp_extract(setting['default.field.min.legal.char.length'], '^[0-9]{1,9}$') AS INTEGER), 0)
            AS shortest
    FROM entity_settings
)
SELECT field_nid, delivery_key, rule_name, entity_nid, count(*) AS violation_count
FROM (
    SELECT field_nid, delivery_key, entity_nid, unnest([
        if(NOT fits, 'type', NULL),
        if(length(field_value) > longest, 'too_long', NULL),
        if(length(field_value) < shortest, 'too_short', NULL),
        if(setting['default.field.allow.non.ascii.chars'] = 'false' AND regexp_matches(field_value, '[^\x00-\x7f]'),
            'non_ascii', NULL),
        if(setting['default.field.allow.control.chars'] = 'false' AND regexp_matches(field_value, '[\x00-\x1f\x7f]'),
            'control', NULL)
    ]) AS rule_name
    FROM cells LEFT JOIN limits USING (entity_nid)
)
WHERE rule_name IS NOT NULL GROUP BY ALL
