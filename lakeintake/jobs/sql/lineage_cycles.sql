WITH RECURSIVE
-- include: table_links
,
starts AS (SELECT node AS origin, node FROM table_nodes),
-- include: paths
SELECT there.origin AS entity_name, min(there.node) AS cycle_name, count(*) AS cycle_size
FROM paths there JOIN paths back ON back.origin = there.node AND back.node = there.origin
GROUP BY ALL HAVING count(*) > 1
