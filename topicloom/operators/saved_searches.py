"""Batch matching of saved searches against documents.

A search has a ``search_id``, a target collection, and ``clauses`` of type
``struct<kind, field, value, lo, hi>``. To avoid a cross join of searches and documents, each search is
indexed by an *anchor*: a join key derived from one of its term clauses or, failing that, from each
power-of-two bucket that one of its ranges overlaps. Each document generates anchors from its values,
and the full predicate is evaluated only for the searches that share one of them.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    forall,
    get,
    lit,
    log2,
    sequence,
    sha2,
    signum,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from topicloom.operators.buckets import build_bucket_levels, bucket_tree
from topicloom.operators.joins import lookup_join
from topicloom.sources.workspace import materialize


@dataclass(frozen=True)
class SearchableFields:
    """The string fields allowed in term clauses, the integer fields allowed in range clauses, and which are arrays.

    A search is anchored on whichever of its fields is listed first here, so list high-cardinality fields first.
    """

    collection: str
    terms: Sequence[str]
    ranges: Sequence[str]
    lists: Collection[str] = ()

    @property
    def plain_ranges(self) -> list[str]:
        """The scalar range fields. Array range fields have no anchors, as they could produce duplicate matches."""
        return [name for name in self.ranges if name not in self.lists]

    def values(self, name: str) -> Column:
        """Return a field's values as a non-null array."""
        return coalesce(name, array()) if name in self.lists else array(name)


def is_valid(fields: SearchableFields) -> Column:
    """Return whether every clause is a term or range clause on a field that supports it. Never null."""

    def is_allowed(clause: Column) -> Column:
        is_term = (clause["kind"] == "term") & clause["field"].isin(*fields.terms)
        is_range = (clause["kind"] == "range") & clause["field"].isin(*fields.ranges)
        return coalesce(is_term | is_range, lit(False))

    return forall(_clauses(), is_allowed)


class SearchMatcher:
    """An index of valid searches by anchor, built once and reusable across document DataFrames."""

    def __init__(self, searches_df: DataFrame, fields: SearchableFields):
        self._fields = fields
        self._tests = [
            _build_field_predicate(fields, name)
            for name in (*fields.terms, *fields.ranges)
        ]
        self._operands = {
            name: value for pred in self._tests for name, value in pred.operands.items()
        }
        can_match = (
            is_valid(fields)
            & forall(_clauses(), _has_operands)
            & ~_has_conflicting_terms(fields)
        )
        prepared_df = searches_df.filter(can_match).withColumns(self._operands)
        self._filed = materialize(
            prepared_df.withColumn("_anchor", explode(_search_anchors(fields))).drop(
                "clauses"
            )
        )

    def match(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per matching search-document pair, with the columns of both except ``clauses``."""
        anchored_df = documents_df.withColumn(
            "_anchor", _document_anchors(self._fields)
        )
        exploded_df = anchored_df.withColumn("_anchor", explode_outer("_anchor"))
        candidates_df = lookup_join(
            exploded_df, self._filed, [self._fields.collection, "_anchor"]
        )
        prefiltered_df = candidates_df.filter(
            _all_of(pred.condition for pred in self._tests if not pred.has_lambda)
        )
        # Filter via explode: Spark would push a filter into the join, where a lambda disables codegen for all candidates.
        match_marker = when(
            _all_of(pred.condition for pred in self._tests if pred.has_lambda),
            lit([True]),
        )
        return prefiltered_df.withColumn("_met", explode(match_marker)).drop(
            "_anchor", "_met", *self._operands
        )


class _FieldPredicate(NamedTuple):
    """A search's clauses on one field, compiled to operand columns and a condition on the document."""

    operands: dict[str, Column]
    condition: Column
    has_lambda: bool = False


def _build_field_predicate(fields: SearchableFields, name: str) -> _FieldPredicate:
    clauses, value = _clauses_on(name), col(name)
    operand_col = f"_wanted_{name}"
    operand = col(operand_col)
    if name in fields.plain_ranges:
        lower_col = f"_lowest_{name}"
        upper_col = f"_highest_{name}"
        bounds = {
            lower_col: array_max(clauses["lo"]),
            upper_col: array_min(clauses["hi"]),
        }
        return _FieldPredicate(
            bounds,
            col(lower_col).isNull() | value.between(col(lower_col), col(upper_col)),
        )
    if name in fields.ranges:
        matches_all = forall(
            operand,
            lambda clause: exists(
                value, lambda x: x.between(clause["lo"], clause["hi"])
            ),
        )
        return _FieldPredicate(
            {operand_col: when(size(clauses) > 0, clauses)},
            operand.isNull() | matches_all,
            has_lambda=True,
        )
    if name in fields.lists:
        contains_all = array_size(array_except(operand, value)) == 0
        return _FieldPredicate(
            {operand_col: when(size(clauses) > 0, clauses["value"])},
            operand.isNull() | contains_all,
        )
    return _FieldPredicate(
        {operand_col: get(clauses["value"], 0)}, operand.isNull() | (value == operand)
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def _clauses() -> Column:
    return coalesce("clauses", array())


def _clauses_on(name: str) -> Column:
    return F.filter(_clauses(), lambda clause: clause["field"] == name)


def _has_operands(clause: Column) -> Column:
    has_bounds = clause["lo"].isNotNull() & clause["hi"].isNotNull()
    return when(clause["kind"] == "term", clause["value"].isNotNull()).otherwise(
        has_bounds
    )


def _has_conflicting_terms(fields: SearchableFields) -> Column:
    """Return whether a search requires two different values for the same scalar field."""
    scalar_fields = [name for name in fields.terms if name not in fields.lists]
    clauses = F.filter(_clauses(), lambda clause: clause["field"].isin(scalar_fields))
    distinct_terms = array_distinct(
        transform(clauses, lambda clause: struct(clause["field"], clause["value"]))
    )
    return size(distinct_terms) > size(array_distinct(clauses["field"]))


def _anchor(name: str, value: Column) -> Column:
    return xxhash64(lit(name), value)


def _wildcard_anchor() -> Column:
    """Return the anchor shared by all documents, used as the fallback for searches with no other anchor."""
    return lit(0).cast("long")


def _magnitude_bucket(value: Column) -> Column:
    """Map 64-bit integers to about 128 order-preserving, log-scale buckets."""
    return (signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))).cast("int")


def _search_anchors(fields: SearchableFields) -> Column:
    candidate_anchors = []
    for name in fields.terms:
        value = get(_clauses_on(name), 0)["value"]
        candidate_anchors.append(when(value.isNotNull(), array(_anchor(name, value))))
    for name in fields.plain_ranges:
        bounds = get(_clauses_on(name), 0)
        buckets = sequence(
            _magnitude_bucket(bounds["lo"]), _magnitude_bucket(bounds["hi"])
        )
        candidate_anchors.append(transform(buckets, partial(_anchor, name)))
    return coalesce(*candidate_anchors, array(_wildcard_anchor()))


def _document_anchors(fields: SearchableFields) -> Column:
    term_anchors = (
        transform(fields.values(name), partial(_anchor, name)) for name in fields.terms
    )
    range_anchors = (
        _anchor(name, _magnitude_bucket(col(name))) for name in fields.plain_ranges
    )
    return array_distinct(
        concat(array(_wildcard_anchor(), *range_anchors), *term_anchors)
    )


def _with_request_id(searches_df: DataFrame, request_cols: Sequence[str]) -> DataFrame:
    """Add ``_request``, a hash of ``request_cols``, so that duplicate searches are evaluated only once."""
    return searches_df.withColumn(
        "_request", unhex(sha2(to_json(struct(*request_cols)), 256))
    )


def count_matches(
    searches_df: DataFrame, documents_df: DataFrame, fields: SearchableFields
) -> DataFrame:
    """Return ``is_valid`` and ``n_matches`` for each search. ``n_matches`` is null for invalid searches."""
    request_cols = [fields.collection, "clauses"]
    requests_df = _with_request_id(searches_df, request_cols)
    matcher = SearchMatcher(
        requests_df.select("_request", *request_cols).distinct(), fields
    )
    counts_df = materialize(matcher.match(documents_df).groupBy("_request").count())
    joined_df = lookup_join(
        requests_df.withColumn("is_valid", is_valid(fields)),
        counts_df,
        ["_request"],
        "left",
    )
    return joined_df.select(
        "search_id",
        "is_valid",
        when(col("is_valid"), zeroifnull("count")).alias("n_matches"),
    )


def bucket_matches(
    searches_df: DataFrame, documents_df: DataFrame, fields: SearchableFields
) -> DataFrame:
    """Aggregate each search's matches into a ``bucket_tree`` by its ``bucket_fields``, if all are term fields.

    All searches share one scan of the documents and one pass per level.
    """
    request_cols = [fields.collection, "clauses", "bucket_fields"]
    are_term_fields = forall("bucket_fields", lambda name: name.isin(*fields.terms))
    requests_df = _with_request_id(
        searches_df.filter((size("bucket_fields") > 0) & are_term_fields), request_cols
    )
    n_levels = requests_df.agg(F.max(size("bucket_fields"))).first()[0] or 1

    def get_level_values(depth: int) -> Column:
        bucket_field = get("bucket_fields", depth)
        return coalesce(
            *(when(bucket_field == name, fields.values(name)) for name in fields.terms)
        )

    levels = {f"level_{depth}": get_level_values(depth) for depth in range(n_levels)}
    matches_df = SearchMatcher(
        requests_df.select("_request", *request_cols).distinct(), fields
    ).match(documents_df)
    buckets_df = bucket_tree(
        build_bucket_levels(matches_df.withColumns(levels), list(levels), ["_request"]),
        ["_request"],
    )
    return lookup_join(
        requests_df.select("search_id", "_request"),
        materialize(buckets_df),
        ["_request"],
    ).drop("_request")
