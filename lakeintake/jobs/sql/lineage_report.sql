WITH RECURSIVE
-- include: table_links
,
below(node) AS (
    SELECT upper(child_entity_name) FROM edges JOIN seeds ON seed_name = parent_entity_name
    UNION SELECT dst FROM links JOIN below ON node = src
),
above(node) AS (
    SELECT upper(parent_entity_name) FROM edges JOIN seeds ON seed_name = child_entity_name
    UNION SELECT src FROM links JOIN above ON node = dst
)
SELECT * FROM edges
WHERE parent_entity_name IN (FROM seeds) OR upper(parent_entity_name) IN (FROM below)
   OR child_entity_name IN (FROM seeds) OR upper(child_entity_name) IN (FROM above)
