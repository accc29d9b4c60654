"""DuckDB reference queries for the ``tasks`` jobs with their default arguments."""

_VALUES = ("source_id", "kind", "task_state", "priority", "task_cost", "resume_data")

_SET_VALUES = ", ".join(
    f"CASE WHEN list_contains(set_cols, '{name}') THEN {name} END AS {name}"
    for name in _VALUES
)

_DEDUPLICATED_CHANGES = "SELECT DISTINCT ON (change_seq) * FROM task_changes"

# For rows t joined to updates u, take each column from the latest update that sets it, or keep the original value.
_UPDATED_VALUES = ", ".join(
    f"if(bool_or(list_contains(u.set_cols, '{name}')),"
    f" arg_max_null(u.{name}, u.change_seq) FILTER (list_contains(u.set_cols, '{name}')), first(t.{name})) AS {name}"
    for name in _VALUES
)

# Updates apply to a task's existing row if it was never deleted, otherwise to the first insert after its last delete.
ROWS_AFTER_KEYED_CHANGES = f"""
WITH log AS ({_DEDUPLICATED_CHANGES} WHERE task_id IS NOT NULL),
deleted AS (SELECT task_id, max(change_seq) AS deleted_at FROM log WHERE op = 'delete' GROUP BY task_id),
born AS (
    SELECT DISTINCT ON (task_id) * FROM (
        SELECT task_id, CAST(NULL AS BIGINT) AS born_at, {", ".join(_VALUES)}
        FROM job_tasks ANTI JOIN deleted USING (task_id)
        UNION ALL
        SELECT task_id, change_seq, {_SET_VALUES} FROM log LEFT JOIN deleted USING (task_id)
        WHERE op = 'insert' AND (deleted_at IS NULL OR change_seq > deleted_at)
    ) ORDER BY task_id, born_at NULLS FIRST
)
SELECT t.task_id, {_UPDATED_VALUES}
FROM born t LEFT JOIN log u
    ON u.task_id = t.task_id AND u.op = 'update' AND (t.born_at IS NULL OR u.change_seq > t.born_at)
GROUP BY t.task_id
"""

TASKS_AFTER_KEYED_CHANGES = (
    f"SELECT * EXCLUDE (resume_data) FROM ({ROWS_AFTER_KEYED_CHANGES})"
)

TASKS_AFTER_ALL_CHANGES = f"""
{TASKS_AFTER_KEYED_CHANGES}
UNION ALL
SELECT * EXCLUDE (resume_data) FROM (
    SELECT row_number() OVER (ORDER BY change_seq) + (
        SELECT coalesce(max(task_id), 0) FROM (SELECT task_id FROM job_tasks UNION ALL SELECT task_id FROM task_changes)
    ), {_SET_VALUES}
    FROM ({_DEDUPLICATED_CHANGES}) WHERE op = 'insert' AND task_id IS NULL
)
"""

TASKS_AFTER_INSERTS = f"""
SELECT task_id, source_id, kind, task_state, priority, task_cost, params, hex(resume_data) AS resume_hex, created_at
FROM (
    SELECT * FROM job_tasks
    UNION ALL BY NAME
    SELECT task_id, {_SET_VALUES}, issued_at AS created_at,
           CASE WHEN list_contains(set_cols, 'params') THEN CAST(to_json(params) AS VARCHAR) END AS params
    FROM task_changes ANTI JOIN job_tasks USING (task_id) WHERE op = 'insert' AND task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY change_seq) = 1
)
"""

GENERATED_KEYS = f"""
SELECT change_seq,
       (SELECT coalesce(max(task_id), 0) FROM job_tasks) + row_number() OVER (ORDER BY change_seq) AS task_id,
       kind, task_state
FROM (SELECT change_seq, {_SET_VALUES} FROM ({_DEDUPLICATED_CHANGES}) WHERE op = 'insert' AND task_id IS NULL)
"""

TASKS_AFTER_UPDATES = f"""
SELECT * EXCLUDE (resume_data) FROM (
    SELECT t.task_id, {_UPDATED_VALUES}, count(u.change_seq) AS n_updates
    FROM job_tasks t LEFT JOIN ({_DEDUPLICATED_CHANGES} WHERE op = 'update') u ON u.task_id = t.task_id GROUP BY t.task_id
)
"""

TASKS_AFTER_DELETE_BY_VALUE = """
SELECT task_id, source_id, task_state
FROM job_tasks ANTI JOIN (SELECT source_id FROM data_sources WHERE retired) USING (source_id)
WHERE task_state IS DISTINCT FROM 'won''t run'
"""

TASKS_AFTER_DELETE_WHERE = """
SELECT task_id, task_state, priority, task_cost FROM job_tasks
WHERE ((task_state = 'failed' AND priority < 3) OR task_cost > 100) IS NOT TRUE
"""

REVIEW_TASKS = """
SELECT (SELECT coalesce(max(task_id), 0) FROM job_tasks) + row_number() OVER (ORDER BY index_name, doc_id) AS task_id,
       source_id, 'queued' AS task_state, index_name, doc_id
FROM store_docs WHERE status = 'review'
"""
