WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM lowered)
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT lang, words, unnest([1, 2, 3]) AS size FROM pieces)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE size >= 2 AND f >= 10
), inner_phrases AS (
    SELECT lang, a, unnest([array_to_string(words[1:2], ' '), array_to_string(words[2:3], ' ')]) AS phrase
    FROM candidates WHERE size = 3
), cuts AS (
    SELECT c.*, unnest(range(1, size)) AS k
    FROM candidates c ANTI JOIN inner_phrases i ON (i.lang, i.phrase) = (c.lang, c.phrase) AND 100 * i.a >= 50 * c.a
), weakest AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
           (1000000 * a::HUGEINT * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
