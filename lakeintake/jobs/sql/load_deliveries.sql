WITH
-- include: classified
SELECT entity_nid, delivery_key, s.sname || '.' || e.sname || '.' || delivery_key AS delivery_id,
    count(*) AS record_count,
    count(*) FILTER (record_class = 'good') AS good_count, count(*) FILTER (record_class = 'bad') AS bad_count,
    count(*) FILTER (record_class = 'ugly') AS ugly_count, count(*) FILTER (record_class = 'chaff') AS chaff_count
FROM classified LEFT JOIN cat_entities e ON e.nid = entity_nid LEFT JOIN cat_sources s ON s.nid = e.source_nid
GROUP BY ALL
