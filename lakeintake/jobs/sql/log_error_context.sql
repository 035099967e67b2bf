WITH
-- include: application_lines
SELECT l.file_path, l.line_no, l.line_text, min(abs(l.line_no - m.line_no)) AS distance
FROM application_lines l JOIN application_lines m ON m.file_path = l.file_path AND m.at_error_time
GROUP BY ALL HAVING distance <= 1000
