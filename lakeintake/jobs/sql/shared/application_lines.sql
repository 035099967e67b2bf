application_lines AS (
    SELECT DISTINCT file_path, line_no, line_text,
        contains(line_text, '2024-06-15 09:47') OR contains(line_text, 'Jun 15, 2024 9:47') AS at_error_time
    FROM log_lines WHERE ends_with(file_path, '/catalina.out')
)
