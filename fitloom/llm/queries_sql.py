"""Brute-force reference implementations of the deduplication queries in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT links.other, reach.reached FROM reach JOIN links USING (vec_id) WHERE reach.reached < links.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE listed AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS w FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, 1 + greatest(len(w) - 3, least(len(w), 1))), lambda i: array_to_string(w[i:i + 3], ' '))) AS s
    FROM listed
), members AS (
    SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT links.other, reach.reached FROM reach JOIN links USING (doc_id) WHERE reach.reached < links.other
)
SELECT doc_id, any_value(len(s)) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sets USING (doc_id) GROUP BY doc_id
"""

REPEATED_WORDS = f"""
WITH listed AS (
    SELECT doc_id, {_WORDS_SQL.format(text="text")} AS w FROM documents
), places AS (
    SELECT doc_id, len(w) AS size, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM listed
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS run
    FROM places
), repeats AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM listed LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
