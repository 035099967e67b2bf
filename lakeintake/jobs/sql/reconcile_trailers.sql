WITH
-- include: csv_lines
SELECT *, actual_count - expected_count AS difference,
    coalesce(['short', 'match', 'over'][sign(difference) + 2], 'unknown') AS verdict
FROM (
    SELECT entity_nid, delivery_key, file_name,
        last(try_cast(regexp_extract(line_text, '^TRAILER\|([0-9]{1,12})$', 1) AS BIGINT) ORDER BY line_no)
            FILTER (starts_with(line_text, 'TRAILER|')) AS expected_count,
        count(*) FILTER (framing IS NULL) AS actual_count
    FROM csv_lines GROUP BY ALL
)
