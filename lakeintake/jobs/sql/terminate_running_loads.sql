WITH
-- include: current_orders
SELECT order_id, entity_nid, load_time,
    row_number() OVER (PARTITION BY entity_nid ORDER BY load_time DESC, order_id DESC)::INTEGER AS recency,
    'TERMINATION_REQUESTED' AS new_status, order_version + 1 AS new_version
FROM current_orders WHERE load_type = 'DATA' AND entity_nid IS NOT NULL
QUALIFY recency <= 500 AND load_status = 'RUNNING'
