WITH
-- include: csv_lines
,
-- include: layouts
,
keyed AS (
    SELECT entity_nid, delivery_key, field_values[1] AS record_key, field_values
    FROM csv_records JOIN layouts USING (entity_nid) WHERE len(field_values) = field_count AND record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_nid, delivery_key, record_key ORDER BY file_name DESC,
        line_no DESC) = 1
),
pairs AS (
    SELECT *, lag(delivery_key) OVER (PARTITION BY entity_nid ORDER BY delivery_key) AS previous_key
    FROM (SELECT DISTINCT entity_nid, delivery_key FROM keyed) QUALIFY previous_key IS NOT NULL
),
old_side AS (
    SELECT p.*, record_key, field_values AS old_values
    FROM pairs p JOIN keyed k ON k.entity_nid = p.entity_nid AND k.delivery_key = p.previous_key
),
new_side AS (
    SELECT pairs.*, record_key, field_values AS new_values FROM pairs JOIN keyed USING (entity_nid, delivery_key)
)
SELECT entity_nid, delivery_key, record_key, previous_key,
    CASE WHEN old_values IS NULL THEN 'inserted' WHEN new_values IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind
FROM old_side FULL JOIN new_side USING (entity_nid, delivery_key, previous_key, record_key)
WHERE old_values IS DISTINCT FROM new_values
