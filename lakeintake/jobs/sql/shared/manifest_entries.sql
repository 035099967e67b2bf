manifest_entries AS (
    SELECT entity_nid, delivery_key, pieces[1] AS file_name,
        CASE WHEN regexp_full_match(pieces[2], '[0-9]{1,12}') THEN try_cast(pieces[2] AS BIGINT) END AS expected_count,
        CASE WHEN regexp_full_match(pieces[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND pieces[3] >= '0001'
             THEN try_cast(pieces[3] AS TIMESTAMP) END AS extracted_at
    FROM (SELECT * RENAME (file_name AS manifest), string_split(line_text, '|') AS pieces FROM landed_lines)
    WHERE ends_with(manifest, '.mf') AND len(pieces) = 3
    QUALIFY row_number() OVER (PARTITION BY entity_nid, delivery_key, pieces[1] ORDER BY manifest DESC,
        line_no DESC) = 1
)
