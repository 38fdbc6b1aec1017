"""Brute-force DuckDB reference queries for the exact reports, over all pairs or all windows.

These are far too slow for a real corpus. Tests use them to validate the operators on samples.
"""

_REACHABILITY_CTE = """
reached(node, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT node, b FROM reached JOIN links ON a = other
)"""

VECTOR_CLASSES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one
    JOIN usable other ON one.vec_id <> other.vec_id AND len(one.vector) = len(other.vector)
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
),{_REACHABILITY_CTE}
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    least(vec_id, min(other)) AS component_id,
    vec_id = component_id AS kept
FROM embeddings
LEFT JOIN reached ON node = vec_id
GROUP BY vec_id
"""

DOCUMENT_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 2], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one
    JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),{_REACHABILITY_CTE}
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
    least(doc_id, min(other)) AS component_id,
    doc_id = component_id AS kept
FROM documents
LEFT JOIN reached ON node = doc_id
GROUP BY doc_id
"""

DEDUPLICATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
later AS (
    SELECT doc_id, place
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone FROM later
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents
LEFT JOIN placed USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
