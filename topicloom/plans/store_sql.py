"""DuckDB reference queries for the ``store`` jobs."""

_VALIDATED_WRITES = """
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN json_type(doc, '$.status') NOT IN ('NULL', 'VARCHAR')
      OR json_type(doc, '$.category') NOT IN ('NULL', 'VARCHAR')
      OR json_type(doc, '$.view_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
      OR TRY_CAST(doc ->> '$.view_count' AS HUGEINT) > 9223372036854775807
      OR json_type(doc, '$.score') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR json_type(doc, '$.tags') NOT IN ('NULL', 'ARRAY')
      OR len(list_filter(json_type(doc, '$.tags[*]'), lambda t: t NOT IN ('NULL', 'VARCHAR'))) > 0
      OR json_type(doc, '$.meta') NOT IN ('NULL', 'OBJECT')
      OR json_type(doc, '$.meta.region') NOT IN ('NULL', 'VARCHAR')
      OR json_type(doc, '$.meta.editor') NOT IN ('NULL', 'VARCHAR') THEN 'mistyped'
END AS reason
FROM (
    SELECT seq, index_name, doc_id, CASE WHEN json_valid(payload) THEN payload END AS doc, count(*) AS n_sent
    FROM doc_upserts GROUP BY ALL
)
"""


def _latest(path: str, clear_condition: str = "false") -> str:
    """Build the SQL aggregate that selects the payload of the latest write to set or clear a field."""
    return (
        f"arg_max(doc, seq) FILTER (json_exists(doc, '$.{path}') OR {clear_condition})"
    )


MERGED_DOCUMENTS = f"""
WITH latest AS (
    SELECT index_name, doc_id, {_latest("status")} AS w_status, {_latest("category")} AS w_category,
           {_latest("view_count")} AS w_views, {_latest("score")} AS w_score, {_latest("tags")} AS w_tags,
           {_latest("meta.region", "json_type(doc, '$.meta') = 'NULL'")} AS w_region,
           {_latest("meta.editor", "json_type(doc, '$.meta') = 'NULL'")} AS w_editor
    FROM ({_VALIDATED_WRITES}) WHERE reason IS NULL GROUP BY index_name, doc_id
)
SELECT index_name, doc_id,
       if(w_status IS NULL, status, w_status ->> '$.status') AS status,
       if(w_category IS NULL, category, w_category ->> '$.category') AS category,
       if(w_views IS NULL, view_count, CAST(w_views ->> '$.view_count' AS BIGINT)) AS view_count,
       if(w_score IS NULL, score, CAST(w_score ->> '$.score' AS DOUBLE)) AS score,
       if(w_tags IS NULL, tags, from_json(w_tags -> '$.tags', '["VARCHAR"]')) AS tags,
       if(w_region IS NULL, meta.region, w_region ->> '$.meta.region') AS region,
       if(w_editor IS NULL, meta.editor, w_editor ->> '$.meta.editor') AS editor
FROM store_docs FULL JOIN latest USING (index_name, doc_id)
"""

WRITE_OUTCOMES = f"""
SELECT seq, index_name, doc_id, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN is_stored OR seq > min(seq) FILTER (reason IS NULL) OVER (PARTITION BY index_name, doc_id) THEN 'updated'
    ELSE 'created'
END AS outcome, n_sent
FROM ({_VALIDATED_WRITES})
LEFT JOIN (SELECT index_name, doc_id, true AS is_stored FROM store_docs) USING (index_name, doc_id)
"""

REFRESHED_BUCKETS = f"""
SELECT index_name, category, count(*) FILTER (is_before) AS count_before, count(*) FILTER (NOT is_before) AS count_after
FROM (
    SELECT index_name, category, true AS is_before FROM store_docs
    UNION ALL SELECT index_name, category, false FROM ({MERGED_DOCUMENTS})
)
WHERE category IS NOT NULL GROUP BY index_name, category
"""

ENRICHED_DOCUMENTS = """
SELECT index_name, doc_id, source_id, source_name, if(retired, 'archived', d.status) AS status,
       if(retired, 'archived', d.status) IS DISTINCT FROM d.status AS status_changed
FROM store_docs d LEFT JOIN data_sources USING (source_id)
"""
