-- The strongest phrases of two and three words per language, for DuckDB.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\n-\r]')) AS piece
    FROM documents
), word_lists AS (
    SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM word_lists GROUP BY lang
), occurrences AS (
    SELECT lang, m AS size, unnest(list_transform(range(1, len(words) - m + 2), lambda i: words[i:i + m - 1])) AS words
    FROM word_lists, (VALUES (1), (2), (3)) sizes(m) WHERE len(words) >= m
), phrases AS (
    SELECT lang, size, words, array_to_string(words, ' ') AS phrase, count(*)::HUGEINT AS a
    FROM occurrences GROUP BY lang, size, words HAVING count(*) >= 10
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS first, array_to_string(words[k + 1:], ' ') AS rest
    FROM phrases, (VALUES (1), (2)) cut(k) WHERE k < size
), scored AS (
    SELECT c.*, f.a AS l, r.a AS r, 1000000 * c.a * c.a // (f.a * r.a) AS score
    FROM cuts c JOIN phrases f ON f.lang = c.lang AND f.phrase = c.first JOIN phrases r ON r.lang = c.lang AND r.phrase = c.rest
), weakest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), covers AS (
    SELECT lang, phrase, max(a) AS a FROM (
        SELECT lang, array_to_string(words[1:2], ' ') AS phrase, a FROM phrases WHERE size = 3
        UNION ALL SELECT lang, array_to_string(words[2:3], ' '), a FROM phrases WHERE size = 3) GROUP BY lang, phrase
), ranked AS (
    SELECT w.*, row_number() OVER (PARTITION BY lang ORDER BY score DESC, w.a DESC, phrase) AS rank
    FROM weakest w LEFT JOIN covers c USING (lang, phrase) WHERE c.a IS NULL OR 100 * c.a < 50 * w.a
)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
