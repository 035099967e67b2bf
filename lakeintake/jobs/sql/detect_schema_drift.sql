WITH
-- include: csv_lines
,
-- include: layouts
,
compared AS (
    SELECT entity_nid, delivery_key, file_name, list_transform(header, lambda n: coalesce(n, '')) AS observed,
        coalesce(names, []) AS expected
    FROM (SELECT entity_nid, delivery_key, file_name, max(field_values) FILTER (line_no = 1) AS header FROM csv_lines
        GROUP BY ALL)
    LEFT JOIN layouts USING (entity_nid)
),
differing AS (
    SELECT *, list_sort(list_distinct(list_filter(observed, lambda n: NOT list_contains(expected, n))))
        AS added_columns,
        if(observed IS NULL, NULL, list_sort(list_distinct(list_filter(expected,
            lambda n: NOT list_contains(observed, n)))))
            AS dropped_columns
    FROM compared
)
SELECT entity_nid, delivery_key, file_name,
    CASE WHEN observed IS NULL THEN 'unreadable' WHEN observed = expected THEN 'none'
         WHEN added_columns = [] AND dropped_columns = [] THEN 'reordered' ELSE 'changed' END AS drift,
    added_columns, dropped_columns
FROM differing
