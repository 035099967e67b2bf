WITH outside AS (
    SELECT nid, sname, replace(sname, 'TMP_', '') AS shortened FROM cat_sources WHERE source_type <> 'INTERNAL'
)
SELECT nid, old_name, proposed_name, renamed, if(renamed, proposed_name, old_name) AS final_name
FROM (
    SELECT nid, sname AS old_name, shortened AS proposed_name,
        shortened <> '' AND NOT EXISTS (FROM outside o WHERE o.nid <> s.nid AND s.shortened IN (o.sname, o.shortened))
            AS renamed
    FROM outside s WHERE contains(sname, 'TMP_')
)
