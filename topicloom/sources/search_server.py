"""Send partial document updates to a search server through its NDJSON bulk API."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, format_string, when

from topicloom.functions.json_text import json_value

# Takes a request body and returns the parsed response; raises OSError on retryable failures.
Transport = Callable[[bytes], Mapping[str, Any]]

# Each bulk action consists of a metadata line and a payload line.
_UPSERT_TEMPLATE = (
    '{"update":{"_index":%s,"_id":%s}}\n{"doc":%s,"doc_as_upsert":true}\n'
)
_INDEX_TEMPLATE = '{"index":{"_index":%s,"_id":%s}}\n%s\n'

# Retryable HTTP statuses: conflict, too many requests and transient server errors.
_RETRY_STATUSES = frozenset({409, 429, 500, 502, 503, 504})


@dataclass(frozen=True)
class HttpTransport:
    """Posts requests to a bulk endpoint URL; ``headers`` may contain credentials."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 120.0

    def __call__(self, body: bytes) -> Mapping[str, Any]:
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/x-ndjson", **self.headers}
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in _RETRY_STATUSES:
                raise
            raise RuntimeError(
                f"The search server refused the request with status {error.code}."
            ) from error


@dataclass(frozen=True)
class BulkLimits:
    """Bulk request size and retry limits. ``first_pause`` is the initial backoff in seconds, doubled on each retry."""

    max_actions: int = 1_000
    max_bytes: int = 5_000_000
    attempts: int = 6
    first_pause: float = 1.0


DEFAULT_LIMITS = BulkLimits()


def send_documents(
    documents: DataFrame,
    index_col: str,
    id_col: str,
    endpoint: str | Transport,
    limits: BulkLimits = DEFAULT_LIMITS,
    whole: bool = False,
) -> DataFrame:
    """Upsert each row's JSON ``document``, one request at a time per partition, and add ``status`` and ``error``.

    If a ``reset`` column is present, its JSON is sent immediately before the document, and the two are always
    retried together. The input must have one row per document, which makes writes order-independent and
    idempotent under task retries. Requests are sent whenever the result is evaluated, so write it only once.
    If ``whole`` is true, each document replaces the existing one instead of being merged into it.
    """
    transport = HttpTransport(endpoint) if isinstance(endpoint, str) else endpoint

    @arrow_udf("struct<status: int, error: string>")
    def send(actions: pa.Array) -> pa.Array:
        batches = _batch_actions(
            [action.encode() for action in actions.to_pylist()], limits
        )
        results = [
            _parse_action_result(item)
            for batch in batches
            for item in _send_with_retries(batch, transport, limits)
        ]
        return pa.array(
            results, pa.struct({"status": pa.int32(), "error": pa.string()})
        )

    def build_action(json_col: str) -> Column:
        doc_key = json_value(col(index_col)), json_value(col(id_col).cast("string"))
        return when(
            col(json_col).isNotNull(),
            format_string(
                _INDEX_TEMPLATE if whole else _UPSERT_TEMPLATE, *doc_key, json_col
            ),
        )

    action = concat_ws(
        "",
        *(
            build_action(name)
            for name in ("reset", "document")
            if name in documents.columns
        ),
    )
    return documents.withColumn("_receipt", send.asNondeterministic()(action)).select(
        *documents.columns, "_receipt.*"
    )


def _batch_actions(
    actions: Sequence[bytes], limits: BulkLimits
) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for action in actions:
        if batch and (
            len(batch) == limits.max_actions
            or batch_bytes + len(action) > limits.max_bytes
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(action)
        batch_bytes += len(action)
    if batch:
        yield batch


def _send_with_retries(
    actions: Sequence[bytes], transport: Transport, limits: BulkLimits
) -> list[Mapping[str, Any]]:
    """Send the actions, retrying only those without a final result, with exponential backoff."""
    results, last_error = {}, None
    for attempt in range(limits.attempts):
        if attempt:
            time.sleep(limits.first_pause * 2 ** (attempt - 1))
        pending = [idx for idx in range(len(actions)) if idx not in results]
        try:
            items = transport(b"".join(actions[idx] for idx in pending))["items"]
        except OSError as error:
            last_error = error
            continue
        action_indices = [
            idx for idx in pending for _ in range(actions[idx].count(b"\n") // 2)
        ]
        for idx, group in groupby(
            zip(action_indices, items, strict=True), itemgetter(0)
        ):
            item_results = [result for _, item in group for result in item.values()]
            if all(result["status"] not in _RETRY_STATUSES for result in item_results):
                results[idx] = max(item_results, key=itemgetter("status"))
        if len(results) == len(actions):
            return [results[idx] for idx in range(len(actions))]
    raise ConnectionError(
        f"The search server did not take all writes in {limits.attempts} attempts."
    ) from last_error


def _parse_action_result(result: Mapping[str, Any]) -> dict[str, Any]:
    return {
        "status": result["status"],
        "error": json.dumps(result["error"]) if "error" in result else None,
    }
