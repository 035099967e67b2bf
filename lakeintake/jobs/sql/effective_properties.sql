WITH
-- include: current_orders
,
loads AS (FROM current_orders WHERE load_type = 'DATA'),
candidates AS (
    SELECT order_id, entry.prop_name AS prop_name, entry.prop_value AS prop_value, 'load' AS prop_scope, place
    FROM (SELECT order_id, unnest(order_props) AS entry, generate_subscripts(order_props, 1) AS place FROM loads)
    WHERE NOT regexp_matches(entry.prop_name, '^(entityProp|sourceProp)\.')
    UNION ALL SELECT order_id, prop_name, prop_value, prop_scope, 0
    FROM loads JOIN cat_properties ON owner_nid = entity_nid AND prop_scope = 'entity'
    UNION ALL SELECT order_id, prop_name, prop_value, prop_scope, -1
    FROM loads JOIN cat_properties ON owner_nid = source_nid AND prop_scope = 'source'
)
SELECT order_id, prop_name, prop_value, prop_scope FROM candidates WHERE prop_value IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY order_id, prop_name)
