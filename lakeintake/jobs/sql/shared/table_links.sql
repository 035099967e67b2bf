-- include: edges
,
links AS (SELECT DISTINCT upper(parent_entity_name) AS src, upper(child_entity_name) AS dst FROM edges),
table_nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links)
