"""DuckDB SQL reference implementations of three text queries, run on a ``documents`` view."""

from ridemart.llm.quality import STOP_WORDS

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normal ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normal) AS text_sha256
FROM normalised
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), neighbours AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM neighbours WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

QUALITY_RESULTS = rf"""
WITH parts AS (
    SELECT doc_id, lang, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest(words[2:]) AS word_2, unnest(words[3:]) AS word_3
    FROM parts
), repeated AS (
    SELECT doc_id, place FROM placed WHERE word_3 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, word_2, word_3) > 1
), covered AS (
    SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) FROM repeated
), listed AS (
    SELECT unnest([word, upper(word[1]) || word[2:], upper(word)]) AS word
    FROM (SELECT unnest(string_split('{" ".join(STOP_WORDS.values())}', ' ')) AS word)
), counted AS (
    SELECT doc_id, lang, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines
                IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullet_lines,
           len([line FOR line IN lines
                IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipsis_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = parts.doc_id) AS n_repeat_words,
           (SELECT count(*) FROM placed SEMI JOIN listed USING (word)
            WHERE placed.doc_id = parts.doc_id) AS n_stop_words
    FROM parts
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_few_words', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(25 * n_stop_words < n_words AND (lang IS NULL OR lang IN {tuple(STOP_WORDS)}),
           'stop_words', NULL),
        if(10 * n_dup_lines > 4 * n_lines, 'repeated_lines', NULL),
        if(n_words < 3 * n_lines, 'short_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""
