WITH
-- include: csv_lines
,
-- include: entity_settings
SELECT entity_nid, delivery_key, delivery_key[:6] AS load_month, record_count
FROM (SELECT entity_nid, delivery_key, count(*) AS record_count FROM csv_records GROUP BY ALL)
LEFT JOIN entity_settings USING (entity_nid)
QUALIFY setting['entity.base.type'] = 'Incremental' OR delivery_key = max(delivery_key)
    OVER (PARTITION BY entity_nid, load_month)
