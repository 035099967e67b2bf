WITH
-- include: current_orders
,
loads AS (
    SELECT order_id, entity_nid, order_props,
        lag(order_id) OVER (PARTITION BY entity_nid ORDER BY load_time, order_id) AS previous_order_id
    FROM current_orders WHERE load_type = 'DATA' AND entity_nid IS NOT NULL AND order_props IS NOT NULL
),
settings AS (
    SELECT order_id AS holder, entry.prop_name AS prop_name, entry.prop_value AS prop_value
    FROM (SELECT order_id, unnest(order_props) AS entry, generate_subscripts(order_props, 1) AS place FROM loads)
    WHERE entry.prop_name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY order_id, entry.prop_name)
),
old_side AS (
    SELECT order_id, prop_name, prop_value AS old_value, true AS had FROM loads
    JOIN settings ON holder = previous_order_id
),
new_side AS (SELECT holder AS order_id, prop_name, prop_value AS new_value, true AS has FROM settings)
SELECT order_id, prop_name, entity_nid, previous_order_id,
    CASE WHEN had IS NULL THEN 'added' WHEN has IS NULL THEN 'removed' ELSE 'changed' END AS change_kind, old_value,
    new_value
FROM old_side FULL JOIN new_side USING (order_id, prop_name) JOIN loads USING (order_id)
WHERE previous_order_id IS NOT NULL AND (had IS NULL OR has IS NULL OR old_value IS DISTINCT FROM new_value)
