WITH
-- include: application_lines
,
openings AS (
    SELECT *,
        regexp_extract(line_text,
            '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}|[A-Z][a-z]{2} \d\d?, \d{4} \d\d?:\d\d:\d\d [AP]M) ([A-Z]+) ',
            ['stamp', 'level']) AS opening,
        try_strptime(opening['stamp'], ['%Y-%m-%d %H:%M:%S,%g', '%b %-d, %Y %-I:%M:%S %p']) AS opened_at
    FROM application_lines
),
entries AS (
    SELECT file_path, entry_no, first(opened_at ORDER BY line_no) AS logged_at,
        first(opening.level ORDER BY line_no) AS level, list(line_text ORDER BY line_no) AS texts
    FROM (SELECT *, max(line_no) FILTER (opened_at IS NOT NULL)
        OVER (PARTITION BY file_path ORDER BY line_no) AS entry_no FROM openings)
    WHERE entry_no IS NOT NULL GROUP BY ALL
)
SELECT file_path, entry_no AS line_no, logged_at, len(texts) AS line_count,
    string_split(coalesce(list_filter(texts, lambda t: starts_with(t, 'Caused by: '))[-1][12:], texts[2]), ':')[1]
        AS root_cause
FROM entries WHERE level = 'ERROR'
