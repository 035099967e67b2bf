WITH
-- include: entity_settings
,
candidates AS (
    SELECT s.sname AS source_name, e.sname AS entity_name, e.nid, e.source_nid AS owner,
        setting['src.file.glob'] AS query
    FROM cat_entities e JOIN cat_sources s ON s.nid = e.source_nid LEFT JOIN entity_settings ON entity_nid = e.nid
    WHERE entity_type = 'EXTERNAL'
)
SELECT source_name, entity_name, count(nid) AS match_count, if(match_count = 1, min(nid), NULL) AS entity_nid,
    if(match_count = 1, min(owner), NULL) AS source_nid, if(match_count = 1, min(query), NULL) AS source_query
FROM (SELECT DISTINCT source_name, entity_name FROM work_orders
    WHERE source_name IS NOT NULL AND entity_name IS NOT NULL)
LEFT JOIN candidates USING (source_name, entity_name)
GROUP BY 1, 2
