WITH
-- include: current_orders
,
-- include: application_lines
,
errors AS (
    SELECT file_path, line_no, regexp_extract_all(line_text, 'delivery=\[([^\]]*)\]', 1)[1] AS delivery_id
    FROM application_lines WHERE contains(line_text, ' ERROR ')
)
SELECT order_id, delivery_id, count(line_no) AS error_count, count(DISTINCT file_path) AS file_count,
    min(file_path) AS first_file_path, first(line_no ORDER BY file_path, line_no) AS first_line_no
FROM current_orders LEFT JOIN errors USING (delivery_id)
WHERE load_type = 'DATA' AND load_status = 'FAILED' GROUP BY ALL
