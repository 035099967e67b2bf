WITH
-- include: entity_settings
,
files AS (
    SELECT entity_nid, delivery_key, file_name, list(line_no ORDER BY line_no) AS numbers,
        first(line_text ORDER BY line_no) AS first_text, last(line_text ORDER BY line_no) = chr(26) AS has_eof
    FROM landed_lines WHERE ends_with(file_name, '.csv') GROUP BY ALL
),
parts AS (
    SELECT *, len(numbers) - has_eof::INTEGER AS line_count,
        coalesce(try_cast(regexp_extract(setting['header.line.count'], '^[0-9]{1,9}$') AS INTEGER), 1) AS header_lines,
        coalesce(try_cast(regexp_extract(setting['trailer.line.count'], '^[0-9]{1,9}$') AS INTEGER), 0)
            AS trailer_lines,
        numbers[header_lines + 1:greatest(line_count - trailer_lines, 0)] AS body,
        regexp_replace(first_text, '^\x{feff}', '') AS header,
        regexp_replace(setting['header.validation.pattern'], '\\r\\n$', '') AS pattern
    FROM files LEFT JOIN entity_settings USING (entity_nid)
)
SELECT entity_nid, delivery_key, file_name, len(body) AS body_lines, body[1] AS first_body_line,
    body[-1] AS last_body_line,
    CASE WHEN pattern IS NULL OR header_lines = 0 OR line_count = 0 THEN NULL
         WHEN setting['header.validation.pattern.is.regex'] = 'true'
             THEN coalesce(TRY(regexp_full_match(header, pattern)), false)
         ELSE header = pattern END AS header_ok
FROM parts
