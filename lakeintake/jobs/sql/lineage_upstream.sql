WITH RECURSIVE
-- include: edges
,
links AS (SELECT DISTINCT upper(child_entity_name) AS src, upper(parent_entity_name) AS dst FROM edges),
first_hop AS (SELECT * FROM edges JOIN seeds ON seed_name = child_entity_name),
starts AS (SELECT seed_name AS origin, upper(parent_entity_name) AS node FROM first_hop),
-- include: paths
SELECT seed_name, parent_field_key, child_field_key, calculation, parent_entity_name, child_entity_name,
    min(hops) AS hops
FROM (SELECT *, 1 AS hops FROM first_hop
      UNION ALL SELECT edges.*, origin, hops + 2 FROM edges JOIN paths ON node = upper(child_entity_name))
GROUP BY ALL
