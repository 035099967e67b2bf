WITH RECURSIVE
-- include: table_links
,
starts AS (SELECT src AS origin, dst AS node FROM links WHERE src <> dst),
-- include: paths
,
blocked AS (SELECT DISTINCT node FROM paths WHERE origin IN (SELECT origin FROM paths WHERE origin = node)),
waves(node, wave) AS (
    SELECT node, 0 FROM table_nodes WHERE node NOT IN (FROM blocked)
    UNION SELECT dst, wave + 1 FROM waves JOIN links ON src = node WHERE src <> dst AND dst NOT IN (FROM blocked)
)
SELECT node AS entity_name, max(wave) AS wave, max(wave) IS NULL AS blocked
FROM table_nodes LEFT JOIN waves USING (node) GROUP BY node
