WITH pages AS (
    SELECT DISTINCT file_path, line_no, try_cast(regexp_replace(line_text, '[0-9]{3}$', '') AS JSON) AS page
    FROM log_lines WHERE starts_with(file_path, '/captures/')
),
loads AS (SELECT file_path, line_no, unnest(json_extract(page, '$.subList[*]')) AS item FROM pages),
entries AS (
    SELECT *, unnest(if(len(listed) > 0, listed, [NULL])) AS entry
    FROM (SELECT *, json_extract(item, '$.workorderProp[*]') AS listed FROM loads)
)
SELECT file_path, line_no, (item ->> 'id')::BIGINT AS order_id, item ->> 'status' AS load_status,
    (item ->> 'loadTime')::BIGINT AS load_time, (item ->> 'recordCount')::BIGINT AS record_count,
    item ->> 'entityName' AS entity_name, item ->> 'infoMessage' AS info_message,
    CASE WHEN starts_with(entry ->> 'name', 'entityProp.') THEN 'entity'
         WHEN starts_with(entry ->> 'name', 'sourceProp.') THEN 'source'
         WHEN len(listed) > 0 THEN 'load' END AS prop_scope,
    regexp_replace(entry ->> 'name', '^(entityProp|sourceProp)\.', '') AS prop_name, entry ->> 'value' AS prop_value
FROM entries
