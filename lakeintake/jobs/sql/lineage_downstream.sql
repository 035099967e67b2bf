WITH RECURSIVE
-- include: table_links
,
first_hop AS (SELECT * FROM edges JOIN seeds ON seed_name = parent_entity_name),
starts AS (SELECT seed_name AS origin, upper(child_entity_name) AS node FROM first_hop),
-- include: paths
SELECT seed_name, parent_field_key, child_field_key, calculation, parent_entity_name, child_entity_name,
    min(hops) AS hops
FROM (SELECT *, 1 AS hops FROM first_hop
      UNION ALL SELECT edges.*, origin, hops + 2 FROM edges JOIN paths ON node = upper(parent_entity_name))
GROUP BY ALL
