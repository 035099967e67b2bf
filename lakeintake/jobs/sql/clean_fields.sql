WITH
-- include: csv_lines
,
-- include: entity_settings
,
trimmed AS (
    SELECT entity_nid, delivery_key, file_name, line_no, place, setting['default.field.nullif.pattern'] AS pattern,
        if(setting['default.field.trim.left'] = 'false', raw, ltrim(raw, ' ')) AS left_trimmed,
        nullif(if(setting['default.field.trim.right'] = 'false', left_trimmed, rtrim(left_trimmed, ' ')), '') AS value,
        if(setting['default.field.nullif.pattern.is.regex'] = 'true', TRY(regexp_full_match(value, pattern)),
            value = pattern)
            AS is_marker
    FROM (SELECT entity_nid, delivery_key, file_name, line_no, unnest(raw_fields) AS raw,
        generate_subscripts(raw_fields, 1) AS place
          FROM csv_records)
    LEFT JOIN entity_settings USING (entity_nid)
)
SELECT entity_nid, delivery_key, file_name, line_no, list(if(is_marker, NULL, value) ORDER BY place) AS field_values,
    (count(*) FILTER (is_marker))::INTEGER AS marker_count
FROM trimmed GROUP BY ALL
