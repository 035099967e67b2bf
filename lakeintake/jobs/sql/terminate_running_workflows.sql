WITH
-- include: current_orders
SELECT order_id, workflow_name, load_time,
    row_number() OVER (PARTITION BY workflow_name ORDER BY load_time DESC, order_id DESC)::INTEGER AS recency,
    'TERMINATION_REQUESTED' AS new_status, order_version + 1 AS new_version
FROM current_orders WHERE load_type = 'PREPARE' AND workflow_name IS NOT NULL
QUALIFY recency <= 100 AND load_status = 'RUNNING'
