WITH RECURSIVE
-- include: field_links
,
copies AS (SELECT src, dst FROM field_links WHERE coalesce(relation_info, '') IN ('', 'copy')),
links AS (FROM copies UNION SELECT dst, src FROM copies),
starts AS (SELECT src AS origin, src AS node FROM links),
-- include: paths
,
members AS (SELECT node AS field_nid, min(origin) AS group_nid FROM paths GROUP BY ALL)
SELECT field_nid, group_nid,
    count(*) OVER whole AS group_size,
    count(DISTINCT business_name) OVER whole AS name_count,
    count(*) FILTER (business_name IS NULL) OVER whole AS unnamed_count,
    count(DISTINCT [business_name]) OVER whole = 1 AS in_sync
FROM members JOIN cat_fields ON nid = field_nid
WINDOW whole AS (PARTITION BY group_nid)
