"""DuckDB reference queries for the ``saved_model`` jobs that do not require inference."""

from topicloom.plans.text_sql import CORPUS_OCCURRENCES

_HAS_VALID_COUNTS = "(len(topic_weights) = 10 AND len(list_filter(topic_weights, lambda w: isfinite(w) AND w >= 0)) = 10)"

_MIXTURES = f"""
SELECT doc_no, topic_weights, list_reduce(topic_weights, lambda total, w: total + w) AS doc_total
FROM model_docs WHERE {_HAS_VALID_COUNTS} AND list_max(topic_weights) > 0
"""

TOPIC_DESCRIPTIONS = f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY expected_count DESC, term_id) AS INTEGER) AS rank,
       term_id, term, expected_count, expected_count / sum(expected_count) OVER (PARTITION BY topic) AS weight
FROM (
    SELECT term_id, term, unnest(topic_weights) AS expected_count, CAST(unnest(range(10)) AS INTEGER) AS topic
    FROM model_vocab JOIN model_terms USING (term_id) WHERE {_HAS_VALID_COUNTS} AND list_min(topic_weights) > 0
)
QUALIFY rank <= 10
"""

EXPORTED_TOPICS = f"""
SELECT row_number() OVER (ORDER BY topic, rank) - 1 AS record_id, topic + 1 AS topic_no, term, weight
FROM ({TOPIC_DESCRIPTIONS})
"""

MODEL_TOPIC_COUNTS = f"""
WITH nodes AS (
    SELECT kind, topic_weights, {_HAS_VALID_COUNTS} AS sound FROM (
        SELECT 'term' AS kind, topic_weights FROM model_terms UNION ALL SELECT 'document', topic_weights FROM model_docs
    )
), topics AS (
    SELECT kind, CAST(unnest(range(10)) AS INTEGER) AS topic FROM (VALUES ('term'), ('document')) kinds(kind)
), sizes AS (
    SELECT kind, topic, count(*) FILTER (sound) AS n_rows, count(*) FILTER (NOT sound) AS n_bad,
           coalesce(sum(topic_weights[topic + 1]) FILTER (sound), 0) AS total,
           count(*) FILTER (
               sound AND list_max(topic_weights) > 0
               AND list_position(topic_weights, list_max(topic_weights)) = topic + 1
           ) AS n_dominant
    FROM topics LEFT JOIN nodes USING (kind) GROUP BY kind, topic
)
SELECT kind, topic, n_rows, n_bad, total, total / nullif(sum(total) OVER (PARTITION BY kind), 0) AS share, n_dominant
FROM sizes
"""

DOMINANT_AND_WEAKEST_TOPICS = f"""
SELECT doc_no,
       CAST(list_position(topic_weights, list_max(topic_weights)) - 1 AS INTEGER) AS dominant_topic,
       list_max(topic_weights) / doc_total AS dominant_weight,
       CAST(list_position(topic_weights, list_min(topic_weights)) - 1 AS INTEGER) AS weakest_topic,
       list_min(topic_weights) / doc_total AS weakest_weight
FROM (SELECT doc_no FROM model_docs) LEFT JOIN ({_MIXTURES}) USING (doc_no)
"""

TOP_DOCUMENTS_PER_TOPIC = f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY round(weight, 9) DESC, doc_no) AS INTEGER) AS rank,
       doc_no, weight, doc_total
FROM (
    SELECT doc_no, doc_total, unnest(topic_weights) / doc_total AS weight, CAST(unnest(range(10)) AS INTEGER) AS topic
    FROM ({_MIXTURES})
)
QUALIFY rank <= 10
"""

TOPIC_BUCKETS_BY_SOURCE = f"""
WITH largest AS (
    SELECT source_id, count(*) AS source_count FROM model_docs WHERE source_id IS NOT NULL
    GROUP BY source_id ORDER BY source_count DESC, source_id LIMIT 100
)
SELECT source_id, dominant_topic AS topic, source_name, source_count,
       count(*) AS doc_count, avg(dominant_weight) AS mean_weight
FROM model_docs JOIN ({DOMINANT_AND_WEAKEST_TOPICS}) USING (doc_no)
JOIN largest USING (source_id) LEFT JOIN data_sources USING (source_id)
WHERE dominant_topic IS NOT NULL GROUP BY ALL
"""

TOPIC_COHERENCE = f"""
WITH holders AS (SELECT term, list(DISTINCT path) AS paths FROM ({CORPUS_OCCURRENCES}) GROUP BY term),
listed AS (SELECT topic, rank, coalesce(paths, []) AS paths FROM ({TOPIC_DESCRIPTIONS}) LEFT JOIN holders USING (term)),
scores AS (
    SELECT a.topic, a.rank,
           CASE WHEN b.rank > a.rank THEN ln((len(list_intersect(a.paths, b.paths)) + 1) / len(a.paths)) END AS score
    FROM listed a JOIN listed b ON a.topic = b.topic AND a.rank <= b.rank WHERE len(a.paths) > 0
)
SELECT topic, CAST(count(DISTINCT rank) AS INTEGER) AS n_found, CAST(count(score) AS INTEGER) AS n_pairs,
       avg(score) AS coherence
FROM (SELECT CAST(unnest(range(10)) AS INTEGER) AS topic) LEFT JOIN scores USING (topic) GROUP BY topic
"""
