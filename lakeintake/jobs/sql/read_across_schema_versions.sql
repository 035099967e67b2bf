WITH
-- include: schema_versions
,
labelled AS (
    SELECT entity_nid, delivery_key, schema_version, list_transform(header, lambda name, place:
        to_json([name]) || len(list_filter(header[:place], lambda other: other IS NOT DISTINCT FROM name))) AS labels
    FROM versioned
),
matched AS (SELECT *, arg_max(labels, delivery_key) OVER (PARTITION BY entity_nid) AS newest FROM labelled)
SELECT entity_nid, delivery_key, file_name, line_no, schema_version,
    list_transform(newest, lambda label: r.field_values[list_position(labels, label)]) AS field_values,
    len(list_filter(newest, lambda label: NOT list_contains(labels, label)))::INTEGER AS absent_count
FROM csv_records r JOIN matched USING (entity_nid, delivery_key)
WHERE len(r.field_values) = len(labels)
