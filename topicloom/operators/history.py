"""CDC history of a keyed table: validated ``changes``, allowing for late-arriving and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, struct, when

from topicloom.functions.patches import latest, patch, patched
from topicloom.operators.changes import DELETE, INSERT, UPDATE, ChangeFormat
from topicloom.operators.joins import lookup_join
from topicloom.sources.workspace import materialize


def snapshot_to_history(
    snapshot: DataFrame, empty_changes: DataFrame, form: ChangeFormat
) -> DataFrame:
    """Convert an initial snapshot to the change schema. Each row becomes an insert with a null sequence number."""
    return empty_changes.unionByName(
        snapshot.withColumn(form.op, lit(INSERT)), allowMissingColumns=True
    )


def get_current_rows(history: DataFrame, form: ChangeFormat) -> DataFrame:
    """Return the current values and an ``is_live`` flag for every key in the history.

    A row is created by the first insert after its last delete, and updates that follow that
    insert are applied to it. An insert with a null sequence number sorts before all other changes.
    """
    events = materialize(history)
    value_cols = form.value_columns(history)
    updates = (
        latest(patch(_is_update_of(form, name), form.seq, col(name))).alias(name)
        for name in value_cols
    )
    first_insert = min_by(
        struct(form.seq, *value_cols), when(form.is_op(INSERT), struct(form.seq))
    )
    by_key = _since_last_delete(events, form).groupBy(form.key)
    key_states = by_key.agg(
        first_insert.alias("_insert"), struct(*updates).alias("_updates")
    )

    def resolve_value(name: str) -> Column:
        insert = col("_insert")
        update = col("_updates")[name]
        precedes_insert = (update["seq"] < insert[form.seq]).eqNullSafe(True)
        return patched(insert[name], when(~precedes_insert, update)).alias(name)

    return key_states.select(
        form.key,
        *map(resolve_value, value_cols),
        col("_insert").isNotNull().alias("is_live")
    )


def still_relevant(history: DataFrame, form: ChangeFormat) -> DataFrame:
    """Compact the history by dropping changes that cannot affect the table, regardless of what arrives later.

    For each key, keep the last delete, any subsequent inserts, and the latest update to each column.
    """
    last_updates = (
        F.max(when(_is_update_of(form, name), col(form.seq)))
        for name in form.value_columns(history)
    )
    by_key = history.groupBy(form.key).agg(array(*last_updates).alias(form.seq))
    last_update_seqs = by_key.select(explode(form.seq).alias(form.seq))
    recent = _since_last_delete(history, form).dropDuplicates([form.key, form.seq])
    return recent.filter(~form.is_op(UPDATE)).unionByName(
        recent.join(last_update_seqs, form.seq, "left_semi")
    )


def _is_update_of(form: ChangeFormat, column: str) -> Column:
    return form.is_op(UPDATE) & form.sets(column)


def _since_last_delete(events: DataFrame, form: ChangeFormat) -> DataFrame:
    """Keep each key's last delete and subsequent events, or all of its events if it has no delete."""
    deletes = (
        events.filter(form.is_op(DELETE))
        .groupBy(form.key)
        .agg(F.max(form.seq).alias("_deleted"))
    )
    joined = lookup_join(events, materialize(deletes), [form.key], "left")
    return joined.filter(
        col("_deleted").isNull() | (col(form.seq) >= col("_deleted"))
    ).select(*events.columns)
