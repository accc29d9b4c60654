"""DuckDB reference queries for the ``streams`` aggregation jobs after the full input table has been processed."""

from topicloom.plans.text_sql import CORPUS_TERM_RANKS

RUNNING_VOCABULARY = f"""
SELECT term, term_count, doc_count, CASE WHEN rank > 300 THEN rank - 301 END AS term_id FROM ({CORPUS_TERM_RANKS})
"""

DAILY_BUCKETS = """
SELECT index_name, created_day,
       CAST(row_number() OVER (PARTITION BY index_name, created_day ORDER BY count(*) DESC, category) AS INT) AS rank,
       category, count(*) AS doc_count
FROM (SELECT index_name, CAST(created_at AS DATE) AS created_day, category FROM store_docs)
WHERE created_day IS NOT NULL AND category IS NOT NULL
GROUP BY index_name, created_day, category QUALIFY rank <= 10
"""

SCORE_STATS_BY_SOURCE = """
SELECT source_id, count(*) AS n_docs, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
       round(avg(value), 9) AS mean, sum(value * value) AS sum_of_squares, var_pop(value) AS variance
FROM (SELECT source_id, CASE WHEN isfinite(score) THEN score END AS value FROM store_docs) GROUP BY source_id
"""
