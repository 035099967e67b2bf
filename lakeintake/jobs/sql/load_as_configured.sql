WITH
-- include: layouts
,
-- include: entity_settings
,
-- include: manifest_entries
,
bodies AS (
-- include: file_bodies
),
announced AS (
-- include: announced_counts
),
switched_off AS (
    SELECT entity_nid, list(prop_name) AS steps FROM (
        SELECT entity_nid, prop_name
        FROM (SELECT DISTINCT entity_nid FROM landed_lines)
        LEFT JOIN cat_entities ON nid = entity_nid
        JOIN cat_properties
            ON (prop_scope, owner_nid) = ('entity', entity_nid) OR (prop_scope, owner_nid) = ('source', source_nid)
        WHERE prop_value IS NOT NULL
        GROUP BY ALL HAVING first(prop_value ORDER BY prop_scope) = 'false'
    )
    GROUP BY ALL
),
picked AS (
    FROM bodies SEMI JOIN manifest_entries USING (entity_nid, delivery_key, file_name)
    UNION ALL
    FROM bodies ANTI JOIN manifest_entries USING (entity_nid, delivery_key)
),
body_records AS (
    SELECT entity_nid, delivery_key, file_name, line_no,
        CASE WHEN strlen(line_text) <= 262144 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
        END AS raw_fields
    FROM landed_lines JOIN picked USING (entity_nid, delivery_key, file_name)
    WHERE line_no BETWEEN first_body_line AND last_body_line
        AND NOT starts_with(line_text, 'TRAILER|') AND NOT regexp_full_match(line_text, '[ \x1a]*')
),
cleaned AS (
    SELECT *, setting['default.field.nullif.pattern'] AS marker,
        if(setting['default.field.trim.left'] = 'false', raw, ltrim(raw, ' ')) AS left_trimmed,
        nullif(if(setting['default.field.trim.right'] = 'false', left_trimmed, rtrim(left_trimmed, ' ')), '') AS trimmed,
        if(setting['default.field.nullif.pattern.is.regex'] = 'true', TRY(regexp_full_match(trimmed, marker)),
            trimmed = marker) AS is_marker,
        if(is_marker, NULL, trimmed) AS field_value,
        try_cast(regexp_extract(setting['default.field.max.legal.char.length'], '^[0-9]{1,9}$') AS INTEGER) AS longest,
        try_cast(regexp_extract(setting['default.field.min.legal.char.length'], '^[0-9]{1,9}$') AS INTEGER) AS shortest
    FROM (
        SELECT entity_nid, delivery_key, file_name, line_no, unnest(raw_fields) AS raw, unnest(types) AS data_type
        FROM body_records JOIN layouts USING (entity_nid) WHERE len(raw_fields) = field_count
    )
    LEFT JOIN entity_settings USING (entity_nid)
),
complete AS (
    SELECT entity_nid, delivery_key, file_name, line_no, count(*) AS width, count(*) FILTER (
        NOT fits OR length(field_value) > nullif(longest, 0) OR length(field_value) < shortest
        OR setting['default.field.allow.non.ascii.chars'] = 'false' AND regexp_matches(field_value, '[^\x00-\x7f]')
        OR setting['default.field.allow.control.chars'] = 'false' AND regexp_matches(field_value, '[\x00-\x1f\x7f]')
    ) = 0 AS is_good
    FROM (
        SELECT *,
-- include: value_fits
        FROM cleaned
    )
    GROUP BY ALL
),
counts AS (
    SELECT entity_nid, delivery_key, count(*) AS records, count(*) FILTER (is_good) AS valid, max(width) AS width
    FROM body_records LEFT JOIN complete USING (entity_nid, delivery_key, file_name, line_no) GROUP BY ALL
),
deliveries AS (
    SELECT *, coalesce(NOT list_contains(steps, 'enable.validation'), true) AS validated,
        validated AND coalesce(NOT headers_ok, false) AS refused
    FROM (
        SELECT entity_nid, delivery_key, count(*) FILTER (ends_with(file_name, '.csv')) AS lines
        FROM landed_lines WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.mf') GROUP BY ALL
    )
    LEFT JOIN (SELECT entity_nid, delivery_key, bool_and(header_ok) AS headers_ok FROM picked GROUP BY ALL)
        USING (entity_nid, delivery_key)
    LEFT JOIN switched_off USING (entity_nid)
)
SELECT entity_nid, delivery_key, if(refused, 'FAILED_SCHEMA_CHANGE', 'FINISHED') AS load_status, expected_count,
    if(refused, 0, coalesce(if(validated, valid, records), 0)) AS good_count,
    if(refused, 0, lines - coalesce(records, 0)) AS chaff_count,
    if(refused, 0, lines - good_count - chaff_count) AS quarantine_count,
    if(refused OR list_contains(steps, 'enable.archiving'), 0, lines) AS archive_count,
    if(refused OR list_contains(steps, 'enable.profiling'), 0, coalesce(width, 0)) AS profiles_count
FROM deliveries JOIN announced USING (entity_nid, delivery_key) LEFT JOIN counts USING (entity_nid, delivery_key)
