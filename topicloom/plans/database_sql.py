"""DuckDB reference queries for the ``database`` jobs."""

from topicloom.plans.tasks_sql import ROWS_AFTER_KEYED_CHANGES

URGENT_TASKS = """
SELECT task_id, source_id, source_name, task_state, priority, task_cost
FROM job_tasks LEFT JOIN data_sources USING (source_id) WHERE priority >= 3
"""

TASKS_AFTER_CHANGES = f"""
SELECT task_id, kind, task_state, priority, task_cost, hex(resume_data) AS resume_hex FROM ({ROWS_AFTER_KEYED_CHANGES})
"""

PURGED_TASKS = """
SELECT task_id, source_id, task_state, priority, task_cost
FROM job_tasks ANTI JOIN (FROM data_sources WHERE retired) USING (source_id)
WHERE task_state IS DISTINCT FROM 'won''t run' AND ((priority < 3 AND task_cost < 1) OR task_cost > 100) IS NOT TRUE
"""
