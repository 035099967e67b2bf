reject_lines AS (
    SELECT DISTINCT file_path, line_no,
        split_part(file_path, '/', 3) AS source_name, split_part(file_path, '/', 4) AS entity_name,
        split_part(file_path, '/', 5) AS delivery_key,
        if(contains(line_text, chr(9)), split_part(line_text, chr(9), 2), line_text) AS reason
    FROM log_lines WHERE regexp_full_match(file_path, '/receiving/[^/]+/[^/]+/[^/]+/log/log_[^/]*\.gz')
)
