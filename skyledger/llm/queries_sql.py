"""DuckDB SQL reference implementations for testing some of the predefined queries.

The statements implement the definitions directly, without sketches, automata or pruning. They
expect every `doc_id` to be non-null and unique.
"""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ngrams_sql(table: str, key: str, word_pattern: str, width: int) -> str:
    """Build a query that returns one row per lowercased word.

    `place` is the word's position, and `phrase` is the n-gram of up to `width` words starting there.
    """
    return f"""
        SELECT {key}, place, list(word) OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
        ) AS phrase
        FROM (
            SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (
                SELECT {key}, regexp_extract_all(
                    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{word_pattern}'
                ) AS words
                FROM {table}
            )
        )
    """


BENCHMARK_CONTAMINATION_SQL = f"""
WITH phrases AS ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_TOKEN_PATTERN, 10)}),
item_windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, array_to_string(phrase, ' ') AS spelled,
        len(phrase) AS width
    FROM ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_TOKEN_PATTERN, 10)})
    WHERE place = 1 OR len(phrase) = 10
),
document_windows AS (
    SELECT doc_id, place, width, array_to_string(phrase[:width], ' ') AS spelled
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM phrases
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS hit
        FROM document_windows JOIN item_windows USING (spelled, width)
    )
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM documents
LEFT JOIN (SELECT doc_id, count(*) AS n_words FROM phrases GROUP BY doc_id) USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""

# Two lines are within edit distance 1 if they share a variant in which a wildcard is inserted or
# replaces one word. Lines with fewer than five words are compared by character instead, and those
# variants use a tab as the wildcard.
LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT doc_id, line, regexp_extract_all(line, '{_WHITESPACE_TOKEN_PATTERN}') AS words,
        row_number() OVER (ORDER BY doc_id, number) AS place
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    )
),
edited AS (
    SELECT place, words AS units, chr(10) AS mark FROM lines WHERE len(words) >= 5
    UNION ALL
    SELECT place, regexp_extract_all(array_to_string(words, ''), '.'), chr(9) FROM lines
    WHERE len(words) < 5 AND length(array_to_string(words, '')) >= 10
),
gaps AS (
    SELECT *, unnest([0, 1]) AS covered
    FROM (SELECT *, unnest(range(len(units) + 1)) AS gap FROM edited)
),
readings AS (
    SELECT place, words FROM lines WHERE len(words) > 0
    UNION ALL
    SELECT place, units[:gap] || [mark] || units[gap + covered + 1:] FROM gaps
),
repeats AS (
    SELECT DISTINCT place, true AS removed
    FROM (SELECT place, md5(array_to_string(words, ' ')) AS reading FROM readings)
    QUALIFY place > min(place) OVER (PARTITION BY reading)
)
SELECT doc_id, count(line) AS n_lines, count(removed) AS n_removed, coalesce(
    string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), any_value(nothing_left)
) AS text
FROM (SELECT doc_id, left(text, 0) AS nothing_left FROM documents)
LEFT JOIN lines USING (doc_id)
LEFT JOIN repeats USING (place)
GROUP BY doc_id
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, array_to_string(phrase, ' ') AS shingle
        FROM ({_ngrams_sql("documents", "doc_id", _WHITESPACE_TOKEN_PATTERN, 5)})
        WHERE place = 1 OR len(phrase) = 5
    )
),
links AS MATERIALIZED (
    SELECT a.doc_id AS reached, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links USING (reached)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""
