current_orders AS (
    SELECT * FROM work_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_version DESC) = 1
)
