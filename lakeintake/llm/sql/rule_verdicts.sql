WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 10 * greatest(n_symbols, len(regexp_extract_all(body, '\.{3,}|…'))) <= n_words
        AND 10 * n_dup_lines <= 3 * len(lines)
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•] ')]) <= 9 * len(lines)
        AND 10 * n_letters >= 6 * word_chars
        AND 10 * len(regexp_extract_all(body, '\p{Lu}')) <= 6 * n_letters
        AND NOT contains(lower(body), 'lorem ipsum') AS kept
FROM measured
