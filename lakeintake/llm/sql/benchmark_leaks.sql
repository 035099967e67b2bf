WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT *, regexp_extract_all(
        regexp_replace(lower(text), '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]',
            ' \0 ', 'g'),
        '[^\x00-/:-@\[-`{-\x7F\xA0¡«»¿\x{2000}-\x{206F}'
            || '\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 4 * count(*) >= 3 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items, coalesce(max(containment), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS items
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
