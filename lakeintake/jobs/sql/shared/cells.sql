-- include: csv_lines
,
-- include: layouts
,
cells AS (
    SELECT *,
-- include: value_fits
    FROM (
        SELECT entity_nid, delivery_key, file_name, line_no, generate_subscripts(nids, 1) AS place,
            unnest(nids) AS field_nid, unnest(names) AS field_name, unnest(types) AS data_type,
            unnest(field_values) AS field_value
        FROM csv_records JOIN layouts USING (entity_nid) WHERE len(field_values) = field_count
    )
)
