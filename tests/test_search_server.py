"""Tests for the bulk sender, using fake transports instead of a search server."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.errors import PythonException

from topicloom.sources.search_server import BulkLimits, HttpTransport, send_documents


@pytest.fixture
def documents(spark):
    rows = [('in"dex', doc_id, json.dumps({"n": doc_id})) for doc_id in range(7)]
    return spark.createDataFrame(
        rows, "name string, id bigint, document string"
    ).coalesce(1)


@pytest.mark.parametrize(
    "limits",
    [
        BulkLimits(max_actions=3, first_pause=0),
        BulkLimits(max_bytes=250, first_pause=0),
    ],
)
def test_bulk_requests_respect_limits_and_retry_only_transient_failures(
    documents, limits
):
    attempts = {}

    def flaky_transport(body: bytes) -> dict:
        lines = [json.loads(line) for line in body.splitlines()]
        assert len(lines) <= 6 and body.endswith(b"\n")
        if attempts.setdefault("connection", body) is body:
            raise ConnectionResetError
        items = []
        for header, action in zip(lines[::2], lines[1::2]):
            doc_id = action["doc"]["n"]
            assert (
                header == {"update": {"_index": 'in"dex', "_id": str(doc_id)}}
                and action["doc_as_upsert"]
            )
            attempts[doc_id] = attempts.get(doc_id, 0) + 1
            assert attempts[doc_id] <= 1 + doc_id % 2
            response = {"status": 429 if attempts[doc_id] <= doc_id % 2 else 200}
            items.append(
                {
                    "update": (
                        {"status": 400, "error": {"type": "mapping"}}
                        if doc_id == 4
                        else response
                    )
                }
            )
        return {"items": items}

    results = send_documents(documents, "name", "id", flaky_transport, limits).collect()
    expected = dict.fromkeys(range(7), (200, None)) | {4: (400, '{"type": "mapping"}')}
    assert {row.id: (row.status, row.error) for row in results} == expected


def test_reset_is_retried_together_with_its_document(documents):
    statuses = [429, 200, 200, 201]

    def throttle_first_reset(body: bytes) -> dict:
        assert [json.loads(line)["doc"] for line in body.splitlines()[1::2]] == [
            {"n": None},
            {"n": 0},
        ]
        return {"items": [{"update": {"status": statuses.pop(0)}} for _ in range(2)]}

    reset_df = documents.filter("id = 0").selectExpr("*", """'{"n":null}' AS reset""")
    assert (
        send_documents(
            reset_df, "name", "id", throttle_first_reset, BulkLimits(first_pause=0)
        )
        .first()
        .status
        == 201
    )


def test_unreachable_server_fails_job_after_max_attempts(documents):
    def unreachable_transport(_: bytes) -> dict:
        raise ConnectionRefusedError

    with pytest.raises(PythonException, match="2 attempts"):
        send_documents(
            documents,
            "name",
            "id",
            unreachable_transport,
            BulkLimits(attempts=2, first_pause=0),
        ).collect()


@pytest.mark.parametrize(
    ("status", "failure"), [(200, None), (429, OSError), (401, RuntimeError)]
)
def test_http_status_determines_whether_error_is_retryable(
    monkeypatch, status, failure
):
    def fake_urlopen(request, timeout):
        assert (request.data, request.get_header("Content-type"), timeout) == (
            b"body",
            "application/x-ndjson",
            5,
        )
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)
        return io.BytesIO(b'{"items": []}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://search.invalid/_bulk", timeout=5)
    if failure is None:
        assert transport(b"body") == {"items": []}
    else:
        with pytest.raises(failure):
            transport(b"body")
