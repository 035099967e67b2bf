WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words, unnest(range(1, 6)) AS size FROM pieces
), counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size,
            unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM worded
    )
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 100
), scored AS (
    SELECT cuts.*, n, head.f AS l, tail.f AS r, (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) cuts
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), extended AS (
    SELECT scored.*, coalesce(max(longer.a), 0) AS longer_count,
        count(*) FILTER (longer.words[2:] = scored.words) AS left_extensions,
        count(*) FILTER (longer.words[:-2] = scored.words) AS right_extensions
    FROM scored LEFT JOIN candidates longer ON longer.lang = scored.lang AND longer.size > scored.size
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, left_extensions, right_extensions
FROM extended WHERE longer_count < a QUALIFY rank <= 2000
