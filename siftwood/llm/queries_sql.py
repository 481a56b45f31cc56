"""DuckDB SQL reference implementations, each defining the expected result of the query with the same name."""

_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWER = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_COPIES = rf"""
WITH normalised AS (
    SELECT doc_id, length({_TEXT}) AS size, regexp_replace({_TEXT}, '[\x20\x09-\x0D]', '', 'g') AS normal FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY normal ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normal) AS group_size, doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM normalised
"""

REPEATED_WORD_WINDOWS = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_TEXT}, {_SPACED_WORD}) AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS content
    FROM words
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(list[n + 1 : n + 5], ' ') FOR n IN range(greatest(len(list) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER}, {_SPACED_WORD}) AS list FROM documents) WHERE len(list) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS origin, b.doc_id AS target FROM sized a JOIN sized b USING (shingle) GROUP BY ALL
    HAVING 100 * count(*) >= 80 * (any_value(a.n_shingles + b.n_shingles) - count(*))
), reachable(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reachable JOIN links USING (origin)
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORD}) AS list FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORD}) AS list,
        least(len(list), 10) AS size
    FROM benchmark
), patterns AS (
    SELECT item, size, unnest([array_to_string(list[n + 1 : n + size], ' ') FOR n IN range(len(list) - size + 1)])
        AS content
    FROM items WHERE size > 0
), windows AS (
    SELECT doc_id, unnest(range(len(list) - size + 1)) AS place,
        unnest([array_to_string(list[n + 1 : n + size], ' ') FOR n IN range(len(list) - size + 1)]) AS content
    FROM texts, (SELECT DISTINCT size FROM patterns)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM windows JOIN patterns USING (content)
)
SELECT doc_id, any_value(len(list)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
