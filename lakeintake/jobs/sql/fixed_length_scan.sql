WITH pieces AS (
    SELECT entity_nid, delivery_key, file_name, line_no, unnest(digits) AS piece,
        generate_subscripts(digits, 1) AS record_no
    FROM (SELECT *, regexp_extract_all(hex(line_text), '.{1,80}') AS digits FROM landed_lines
        WHERE ends_with(file_name, '.dat'))
),
texts AS (
    SELECT *, length(piece) < 80 AS is_short, if(is_short, NULL, piece) AS whole,
        nullif(trim(TRY(decode(unhex(whole[1:20]))), ' '), '') AS account_code,
        nullif(trim(TRY(decode(unhex(whole[21:48]))), ' '), '') AS holder_name,
        trim(TRY(decode(unhex(whole[49:64]))), ' ') AS day,
        trim(TRY(decode(unhex(whole[65:80]))), ' ') AS amount
    FROM pieces
)
SELECT entity_nid, delivery_key, file_name, line_no, record_no::INTEGER AS record_no, is_short, account_code,
    holder_name,
    CASE WHEN regexp_full_match(day, '[0-9]{8}') AND day >= '0001'
         THEN try_cast(day[:4] || '-' || day[5:6] || '-' || day[7:] AS DATE) END AS posted_on,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+') THEN try_cast(amount AS BIGINT) END AS cents
FROM texts
