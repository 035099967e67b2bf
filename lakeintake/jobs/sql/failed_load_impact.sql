WITH RECURSIVE
-- include: table_links
,
-- include: current_orders
,
failing AS (
    SELECT entity_nid, upper(sname) AS node, load_time
    FROM current_orders JOIN cat_entities ON nid = entity_nid WHERE load_type = 'DATA'
    QUALIFY row_number() OVER (PARTITION BY entity_nid ORDER BY load_time DESC, order_id DESC) = 1
        AND load_status = 'FAILED'
),
starts AS (SELECT entity_nid AS origin, node FROM failing),
-- include: paths
SELECT paths.node AS entity_name, count(*) AS failing_count, min(hops) AS hops, min(load_time) AS oldest_failure
FROM paths JOIN failing ON entity_nid = origin GROUP BY ALL
