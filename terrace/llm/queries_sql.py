"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Assumes unique ids."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

LINE_QUALITY_SQL = rf"""
WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
        count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated) GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_replace(lower(line), '[^\p{{L}}]', '', 'g') AS letters
    FROM (SELECT doc_id, host, host_documents, unnest(split(text, chr(10))) AS line FROM texts)
),
judged AS (
    SELECT *, letters <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY host, letters)
        > greatest(3, least(1000, 0.005 * host_documents)) AS removed
    FROM lines
),
by_document AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
        count(line) FILTER (regexp_matches(line, {_WORD_PATTERN}))
            - count(DISTINCT line) FILTER (regexp_matches(line, {_WORD_PATTERN})) AS n_dup_lines,
        bool_or(removed) AND sum(IF(removed, 0, length(letters)))
            < greatest(100, 0.5 * sum(length(letters))) AS depleted
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted
FROM texts JOIN by_document USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_BARE_WORD_PATTERN}) AS words FROM documents),
items AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_BARE_WORD_PATTERN}) AS words
    FROM benchmark
),
windows AS (
    SELECT item_id, hash(words) AS wording, origin, width,
        words[origin:origin + width - 1] AS phrase
    FROM (
        SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS origin
        FROM items WHERE len(words) > 0
    )
),
phrases AS (
    SELECT doc_id, width, generate_subscripts(found, 1) AS place, unnest(found) AS phrase
    FROM (
        SELECT doc_id, width,
            [words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)] AS found
        FROM texts, (SELECT DISTINCT width FROM windows)
    )
),
hits AS (FROM phrases JOIN windows USING (width, phrase)),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM hits) GROUP BY doc_id
),
diagonals AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY doc_id, item_id, wording, place - origin ORDER BY place
    ) AS run FROM hits
),
longest AS (
    SELECT doc_id, max(length) AS length FROM (
        SELECT doc_id, count(*) + width - 1 AS length FROM diagonals
        GROUP BY doc_id, item_id, wording, width, place - origin, run
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(length, 0) AS longest_match
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
"""
