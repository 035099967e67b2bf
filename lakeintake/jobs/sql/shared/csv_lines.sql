csv_texts AS (
    SELECT *,
        CASE WHEN line_no = 1 THEN 'header'
             WHEN starts_with(line_text, 'TRAILER|') THEN 'trailer'
             WHEN regexp_full_match(line_text, '[ \x1a]*') THEN 'blank' END AS framing,
        if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS body
    FROM landed_lines WHERE ends_with(file_name, '.csv')
),
csv_fields AS (
    SELECT *,
        CASE WHEN strlen(body) <= 262144 AND regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
        END AS raw_fields
    FROM csv_texts
),
csv_lines AS (SELECT *, list_transform(raw_fields, lambda f: nullif(trim(f, ' '), '')) AS field_values FROM csv_fields),
csv_records AS (SELECT * FROM csv_lines WHERE framing IS NULL)
