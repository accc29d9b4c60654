"""Brute-force DuckDB reference queries for some of the jobs in ``queries``."""

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

_REACHABILITY_CTE = """
reached AS (SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other),
groups AS (
    SELECT id, least(id, min(other)) AS component_id, (SELECT count(*) FROM links l WHERE l.id = r.id) AS n_links
    FROM reached r GROUP BY id
)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM ({_WORDS_SQL})
),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS s
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
{_REACHABILITY_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    coalesce(component_id, doc_id) AS component_id, coalesce(n_links, 0) AS n_links
FROM documents d LEFT JOIN groups ON id = doc_id
"""

# The CRC-32 of the id cast to a string, computed bit by bit.
_ID_CHECKSUM = f"""
xor({0xFFFFFFFF}, list_reduce(
    flatten([[CAST(ord(c) >> b & 1 AS BIGINT) FOR b IN range(8)] FOR c IN split(CAST(doc_id AS VARCHAR), '')]),
    lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * {0xEDB88320}),
    {0xFFFFFFFF}
))
"""

UNIGRAM_SCORES = f"""
WITH folds AS (SELECT *, {_ID_CHECKSUM} % 7 = 2 AS held_out FROM ({_WORDS_SQL})),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT CAST(sum(c) AS BIGINT) FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

SIMILAR_VECTORS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_REACHABILITY_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(groups.component_id, vec_id) AS component_id,
    coalesce(groups.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN groups ON id = vec_id
"""
