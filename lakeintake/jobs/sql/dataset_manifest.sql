WITH
-- include: manifest_entries
,
present AS (
    SELECT entity_nid, delivery_key, file_name, count(*) AS lines FROM landed_lines
    WHERE NOT ends_with(file_name, '.mf') GROUP BY ALL
)
SELECT entity_nid, delivery_key, file_name,
    CASE WHEN lines IS NULL THEN 'missing' WHEN listed.file_name IS NULL THEN 'unlisted'
        ELSE 'picked' END AS file_state,
    expected_count, extracted_at, coalesce(lines, 0) AS line_count
FROM manifest_entries listed FULL JOIN present USING (entity_nid, delivery_key, file_name)
