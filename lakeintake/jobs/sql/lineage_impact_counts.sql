WITH RECURSIVE
-- include: table_links
,
starts AS (SELECT node AS origin, node FROM table_nodes),
-- include: paths
SELECT t.node AS entity_name,
    (SELECT count(*) FROM links WHERE src = t.node AND dst <> src) AS direct_count,
    (SELECT count(*) FROM paths p WHERE p.origin = t.node AND hops > 0) AS downstream_count,
    (SELECT count(*) FROM paths p WHERE p.node = t.node AND hops > 0) AS upstream_count,
    (SELECT max(hops) FROM paths p WHERE p.origin = t.node) AS max_hops
FROM table_nodes t
