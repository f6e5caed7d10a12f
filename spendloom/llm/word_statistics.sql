-- The columns of quality_verdicts that do not depend on the chosen rules.
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, position, list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS 4 PRECEDING) AS five_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM parts)
), repeated AS (
    SELECT doc_id, count(DISTINCT position - back) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1), range(5) AS steps(back)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * coalesce(repeated.n_repeat_words, 0) > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeated USING (doc_id)
