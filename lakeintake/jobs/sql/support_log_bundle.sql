WITH
-- include: application_lines
,
server_lines AS (SELECT DISTINCT * FROM log_lines WHERE regexp_full_match(file_path, '/servers/[^/]+/logs/[^/]+')),
main AS (
    SELECT *, min(line_no) FILTER (at_error_time) OVER (PARTITION BY file_path) AS first_match,
        bool_or(contains(line_text, 'Schema upgrade'))
            OVER (PARTITION BY file_path ORDER BY line_no RANGE BETWEEN 50 PRECEDING AND 50 FOLLOWING) AS near_restart,
        sum(strlen(line_text) + 1) OVER (PARTITION BY file_path ORDER BY line_no DESC) AS bytes_to_end
    FROM application_lines SEMI JOIN server_lines USING (file_path)
),
newest AS (
    SELECT file_path FROM server_lines WHERE regexp_matches(split_part(file_path, '/', 5), '^(localhost|gc\.)')
    QUALIFY row_number() OVER (
        PARTITION BY split_part(file_path, '/', 3), split_part(file_path, '/', 5)[:2] ORDER BY flushed_at DESC,
        file_path DESC) = 1
)
SELECT 'after_error' AS section, file_path, line_no, line_text FROM main WHERE line_no > first_match
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 500
UNION ALL SELECT 'restarts', file_path, line_no, line_text FROM main WHERE near_restart AND contains(line_text, 'INFO')
UNION ALL SELECT 'tail', file_path, line_no, line_text FROM main WHERE bytes_to_end <= 2097152
UNION ALL SELECT 'newest', file_path, line_no, line_text FROM server_lines SEMI JOIN newest USING (file_path)
