WITH
-- include: manifest_entries
,
-- include: csv_lines
,
-- include: entity_settings
,
counts AS (
    SELECT d.entity_nid, d.delivery_key,
        (SELECT sum(expected_count) FROM manifest_entries m
            WHERE m.entity_nid = d.entity_nid AND m.delivery_key = d.delivery_key)::BIGINT
            + coalesce(try_cast(regexp_extract(setting['dataset.expected.record.count.adjustment'], '^-?[0-9]{1,9}$')
                AS BIGINT), 0)
            AS expected_count,
        (SELECT count(*) FROM csv_lines c WHERE c.entity_nid = d.entity_nid AND c.delivery_key = d.delivery_key
            AND (framing IS NULL OR setting['dataset.expected.record.count.excludes.chaff'] = 'false')) AS actual_count
    FROM (SELECT DISTINCT entity_nid, delivery_key FROM landed_lines) d LEFT JOIN entity_settings USING (entity_nid)
)
SELECT *, actual_count - expected_count AS difference,
    CASE WHEN difference = 0 THEN 'match' WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over'
        ELSE 'unknown' END AS verdict
FROM counts
