WITH
-- include: current_orders
SELECT entity_nid, order_id, load_time, load_status,
    CASE WHEN contains(concat(load_status, chr(10), info_message), 'expected header patternString')
        THEN 'FAILED_SCHEMA_CHANGE'
         WHEN contains(concat(load_status, chr(10), info_message), 'FAILED') THEN 'FAILED'
         ELSE load_status END AS outcome
FROM current_orders WHERE load_type = 'DATA' AND entity_nid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_nid ORDER BY load_time DESC, order_id DESC) = 1
