"""Generate a small edge-case dataset with nulls, duplicates, hot keys, extreme values and malformed JSON.

All data is synthetic, including the deliberately corrupted texts.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
NAN, INFINITY = float("nan"), float("inf")
MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)

WORDS = ["".join(letters) for letters in product("bdgklmr", "aeiou", "nstv", "aeiou")]
INDEXES = ["articles", "articles", "articles", "notes", "Notes", "", "a/b=c %20"]
SOURCES = [17, 17, 17, 17, 1, 2, 3, -4, 999, None]
TIMES = [
    None,
    datetime(2024, 3, 1),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 0, 1),
    datetime(2024, 2, 29, 23, 59),
]

TEXTS = [
    None,
    "",
    " \t\r\n",
    "--- 404 ??? ---",
    "Spark spark, SPARK the data",
    "Größe café\tabc1  word\nline\x0bfeed\x0cform",
    "alpha\xa0beta word\x85 ﻿mark zero​width café",
    "𠀀𠀁𠀂𠀃 𠀀𠀁 ＬＯＶＥ ﬁnal 🙂🙂🙂🙂 İstanbul",
    "Velmora, velmora_2 VELMORA! xvelmora évelmoraé velmoravelmora",
    'quote " backslash \\ control \x01 newline \r\n',
    "x" * 5000,
]

PAYLOADS = [
    None,
    "",
    "timed out",
    "null",
    "{}",
    ' { "status" : "draft" } ',
    '[{"status":"draft"}]',
    '{"status":"wit',
    '{"status":"draft"} trailing',
    "{'status':'draft'}",
    '{"status":null,"Status":"published"}',
    '{"st\\u0061tus":"\\u00e9conomie |1|"}',
    '{"status":3}',
    '{"status":"3","category":""}',
    '{"category":null}',
    '{"category":"science "}',
    '{"category":["law"]}',
    '{"view_count":9223372036854775807}',
    '{"view_count":-9223372036854775808}',
    '{"view_count":9223372036854775808}',
    '{"view_count":5.0}',
    '{"view_count":1e2}',
    '{"view_count":"7"}',
    '{"view_count":null,"score":-2}',
    '{"score":1.5E-3}',
    '{"score":"1.5"}',
    '{"score":true}',
    '{"tags":[]}',
    '{"tags":null}',
    '{"tags":["a",null,"a","[\\"1"]}',
    '{"tags":["a",1]}',
    '{"tags":[["a"]]}',
    '{"tags":"[]"}',
    '{"meta":null}',
    '{"meta":{}}',
    '{"meta":{"region":"north"}}',
    '{"meta":{"editor":null,"Region":5}}',
    '{"meta":{"editor":"kim","region":"south"}}',
    '{"meta":{"region":5}}',
    '{"meta":"{}"}',
    '{"boost":2,"":true,"meta/region~1":{"c":[1.50,"x"]}}',
    '{"boost":[null,[],[2.0]],"pinned":null}',
    '{"boost":"high","huge":123456789012345678901234567890123456789012345,"none":[]}',
]

# Updates to the remaining store columns and nested objects, before and after payloads that delete or overwrite them.
NESTED_PAYLOADS = [
    '{"author":"NEW","lang":"en","serial_no":9007199254740993}',
    '{"author":null,"body":"rewritten","ratings":[7,null],"source_id":4}',
    '{"geo":{"x":1}}',
    '{"geo":{"y":2,"place":{"city":"Velo"}},"audit":{"round":2},"lang":"en"}',
    '{"geo":{"place":{"city":["","Velo",null,"Velo",5],"a/~\\"b":{}}},"metrics":{"reads":[4,4,1.5,"9"]}}',
    '{"geo":{"place":[{"city":"Inner"}]},"audit":{"round":[0,[3]]},"metrics":{"reads":7}}',
    '{"geo":{"place":null},"Geo":{"":{"":0}}}',
    '{"geo":{"place":{}},"geo-x":1,"audit":{"round":3.5}}',
    '{"geo":{},"audit":{"round":"2"}}',
    '{"geo":null}',
    '{"geo":"{\\"x\\":[","audit":{"round":1.0,"by":{"team":{"size":18446744073709551617}}}}',
    '{"meta":{"floor":{"no":3}},"audit":{"by":false}}',
]

EXTRAS = [
    None,
    "size 12",
    '{"stats":{"bytes":12,"rat',
    '{"stats":{"bytes":1}}}',
    '{"stats":{"bytes":9007199254740993,"ratio":0.1}}',
    '{"stats":{"bytes":9007199254740993.9,"ratio":3}}',
    '{"stats":{"bytes":900719925474099.35e1,"ratio":-2.5E-3}}',
    '{"stats":{"bytes":-9223372036854775808.5,"ratio":"0.1"}}',
    '{"stats":{"bytes":9223372036854775808,"ratio":true}}',
    '{"stats":{"bytes":0.99999999999999999999999999999999999999999,"ratio":[1]}}',
    '{"stats":{"bytes":"12","ratio":null},"n":1,"n":2}',
    '{"stats":{"bytes":-0.0e99999}}',
    '{"stats":{"bytes":1e99999}}',
    '{"stats":[{"bytes":1}]}',
    '{"stats":"{\\"bytes\\":1}"}',
    '{"Stats":{"bytes":1},"bytes":2,"old":{"stats":{"bytes":3}}}',
]

WEIGHTS = [
    [],
    [0.0] * 10,
    [2.0] * 10,
    [1.0] * 9,
    [1.0] * 11,
    [500.0] * 9 + [None],
    [500.0] * 9 + [NAN],
    [500.0] * 9 + [INFINITY],
    [500.0] * 9 + [-1.0],
    [500.0] * 9 + [0.0],
    [1e-7] * 10,
    [1.0, 300.0, 300.0] + [1.0] * 7,
    [1.0, 300.0, 300.0] + [1.0] * 7,
]


def _table(size: int, rng: random.Random, **columns) -> pa.Table:
    """Build a table from ``(dtype, values)`` specs; ``values`` is a function of the row index or a list to sample."""
    return pa.table(
        {
            name: pa.array(
                [
                    values(i) if callable(values) else rng.choice(values)
                    for i in range(size)
                ],
                dtype,
            )
            for name, (dtype, values) in columns.items()
        }
    )


def _with_duplicates(table: pa.Table, rng: random.Random) -> pa.Table:
    indices = [*range(len(table)), *rng.choices(range(len(table)), k=len(table) // 5)]
    rng.shuffle(indices)
    return table.take(indices)


def _make_texts(rng: random.Random, length: int):
    """Return a text factory: edge cases first, then texts on three topics, with every seventh row a duplicate."""

    def make_text(i: int) -> str | None:
        if i < len(TEXTS):
            return TEXTS[i]
        return " ".join(
            WORDS[:length] if i % 7 == 0 else rng.choices(WORDS[i % 3 :: 3], k=length)
        )

    return make_text


def _text_tables(rng: random.Random) -> dict[str, pa.Table]:
    paths = [
        "feed/doc-{}.txt",
        "Feed/old/a+b {}",
        "feed/top%20{}.text",
        "feed/_hidden{}",
        "feed/größe{}.txt",
        "{}.gz",
    ]

    def make_weights(i: int) -> list:
        return (
            WEIGHTS[i]
            if i < len(WEIGHTS)
            else [rng.expovariate(1) ** 3 + 0.001 for _ in range(10)]
        )

    sentences = _table(
        150,
        rng,
        id=(LONG, lambda i: i if i % 3 else -1),
        sentence=(TEXT, _make_texts(rng, 8)),
    )
    return {
        "corpus_files": _table(
            70,
            rng,
            path=(TEXT, lambda i: paths[i % len(paths)].format(i)),
            source_id=(LONG, lambda i: 5 if i < 3 else rng.choice(SOURCES)),
            modified_at=(TIME, TIMES),
            text=(TEXT, _make_texts(rng, 60)),
        ),
        "documents": _table(
            40, rng, doc_id=(LONG, lambda i: i), text=(TEXT, _make_texts(rng, 40))
        ),
        "sentence_rows": _with_duplicates(sentences, rng),
        "stop_words": pa.table({"word": ["THE", "the", "don't", "Bana"]}),
        "model_vocab": _table(
            200,
            rng,
            term_id=(LONG, lambda i: 3 * i - 30),
            term=(TEXT, lambda i: WORDS[2 * i]),
        ),
        "model_terms": _table(
            190,
            rng,
            term_id=(LONG, lambda i: 3 * i - 33),
            topic_weights=(pa.list_(DOUBLE), make_weights),
        ),
        "model_docs": _table(
            60,
            rng,
            doc_no=(LONG, lambda i: 30 - i),
            source_id=(LONG, SOURCES),
            topic_weights=(pa.list_(DOUBLE), make_weights),
        ),
    }


def _store_tables(rng: random.Random) -> dict[str, pa.Table]:
    tags = [
        None,
        [],
        [None],
        ["urgent", "urgent", None],
        ["Urgent", ""],
        WORDS[:14],
        ["urgent", *WORDS[5:9]],
    ]
    edge_case_authors = [None, "", "ann", "Ann", "ann ", "Ｚ", "𠀀"]
    edge_case_scores = [None, NAN, INFINITY, -2.7, 0.0, 2.0**63]
    four_bucket_fields = ["lang", "tags", "category", "status"]
    clauses = [
        *(
            ("term", field, value, None, None)
            for field, value in [("tags", "urgent"), ("lang", "en"), ("author", "")]
        ),
        *(
            ("term", field, value, None, None)
            for field, value in [("status", "published"), ("category", "science")]
        ),
        *(
            ("range", "ratings", None, low, high)
            for low, high in [(4, 5), (1, 10), (2, 2**40)]
        ),
        *(
            ("range", "serial_no", None, low, high)
            for low, high in [(MIN_LONG, MAX_LONG), (-1, 0), (2**53 + 1, 2**54)]
        ),
        ("range", "view_count", "ignored", 0, 100),
    ]
    invalid_clauses = [
        None,
        ("Term", "lang", "en", 0, 0),
        ("term", None, "en", 0, 0),
        ("range", "lang", "en", 0, 9),
    ]
    invalid_clauses += [
        ("term", "lang", None, 0, 0),
        ("range", "ratings", None, 5, 4),
        ("range", "ratings", None, None, 4),
    ]
    clause_type = pa.struct(
        {"kind": TEXT, "field": TEXT, "value": TEXT, "lo": LONG, "hi": LONG}
    )

    def sample_clauses(i: int) -> list | None:
        return (
            None
            if i == 20
            else [*invalid_clauses[i : i + 1], *rng.sample(clauses, rng.randint(0, 2))]
        )

    payloads = PAYLOADS + NESTED_PAYLOADS
    upserts = _table(
        400,
        rng,
        seq=(LONG, lambda i: 10 * i - 50),
        index_name=(TEXT, [*INDEXES, "new"]),
        doc_id=(LONG, lambda _: rng.choice([1, 1, rng.randint(-3, 25)])),
        sent_at=(TIME, TIMES),
        payload=(TEXT, lambda i: payloads[i % len(payloads)]),
    )
    return {
        "store_docs": _table(
            700,
            rng,
            doc_id=(LONG, lambda i: i if i % 7 < 3 else i // 7),
            index_name=(TEXT, lambda i: INDEXES[i % 7]),
            source_id=(LONG, lambda i: i if i % 4 == 0 else rng.choice(SOURCES)),
            serial_no=(
                LONG,
                [
                    None,
                    MIN_LONG,
                    MAX_LONG,
                    -1,
                    0,
                    7,
                    7,
                    7,
                    7,
                    10_000,
                    2**53,
                    2**53 + 1,
                    2**54,
                ],
            ),
            author=(
                TEXT,
                lambda i: WORDS[i] if i % 3 else rng.choice(edge_case_authors),
            ),
            category=(TEXT, [None, "", "science", "science", "science ", *WORDS[:12]]),
            status=(
                TEXT,
                [
                    None,
                    "published",
                    "published",
                    "published",
                    "Published",
                    "review",
                    "archived",
                ],
            ),
            lang=(TEXT, [None, "en", "en", "EN"]),
            tags=(pa.list_(TEXT), tags),
            view_count=(LONG, [None, -1, 0, 99, 100, 1000, 5000, 5001, MAX_LONG]),
            score=(
                DOUBLE,
                lambda i: (
                    [None, 0.1][i % 7 - 5]
                    if i % 7 > 4
                    else rng.choice(edge_case_scores)
                ),
            ),
            ratings=(
                pa.list_(INT),
                [None, [], [None], [3, 6], [4, 5, 5], [1, None, 10]],
            ),
            meta=(
                pa.struct({"region": TEXT, "editor": TEXT}),
                [None, (None, None), ("north", "lee"), ("North", None)],
            ),
            created_at=(TIME, TIMES),
            body=(TEXT, _make_texts(rng, 12)),
            extra=(TEXT, EXTRAS),
        ),
        "doc_upserts": _with_duplicates(upserts, rng),
        "saved_searches": _table(
            70,
            rng,
            search_id=(LONG, lambda i: i),
            index_name=(TEXT, [*INDEXES, "missing", None]),
            clauses=(pa.list_(clause_type), sample_clauses),
            bucket_fields=(
                pa.list_(TEXT),
                [
                    None,
                    [],
                    ["lang", None],
                    ["ratings"],
                    ["author"],
                    ["tags", "tags"],
                    four_bucket_fields,
                ],
            ),
        ),
    }


def _task_tables(rng: random.Random) -> dict[str, pa.Table]:
    shared_columns = {
        "source_id": (LONG, SOURCES),
        "kind": (TEXT, [None, "", "fit", "größe 𠀀"]),
        "task_state": (
            TEXT,
            [
                None,
                "failed",
                "failed ",
                "won't run",
                "Won't run",
                "'; DROP TABLE job_tasks; --",
            ],
        ),
        "priority": (INT, [None, 0, 3, 9]),
        "task_cost": (DOUBLE, [None, 0.1, 100.0, 100.5]),
    }
    resume_data = (pa.binary(), [None, b"", b"\x00\xff'", bytes(range(256)) * 16])
    column_names = [
        *shared_columns,
        "params",
        "resume_data",
        "task_id",
        "created_at",
        "Kind",
        None,
    ]

    def sample_task_id(_: int) -> int | None:
        return rng.choice(
            [
                None,
                2**60 + 4,
                2**60 + 4,
                *(2**60 + rng.randint(0, 90) for _ in range(4)),
            ]
        )

    change_log = _table(
        500,
        rng,
        change_seq=(LONG, lambda i: 7 * i - 20),
        op=(
            TEXT,
            [
                None,
                "UPDATE",
                "replace",
                *["insert"] * 6,
                *["update"] * 8,
                *["delete"] * 3,
            ],
        ),
        task_id=(LONG, sample_task_id),
        set_cols=(
            pa.list_(TEXT),
            lambda i: (
                rng.choices(column_names, k=rng.randint(0, 8)) if i % 11 else None
            ),
        ),
        **shared_columns,
        params=(
            pa.struct({"topics": INT, "labels": pa.list_(TEXT)}),
            [None, (None, None), (4, ['"é', None]), (0, [])],
        ),
        resume_data=resume_data,
        issued_at=(
            TIME,
            lambda i: datetime(2024, 1, 1) + timedelta(hours=i) if i % 9 else None,
        ),
    )
    return {
        "data_sources": pa.table(
            {
                "source_id": [17, 1, 2, 3, 77],
                "source_name": ["O'Neil wire", None, "", "desk ", "unused"],
                "retired": [False, True, None, True, True],
            }
        ),
        "job_tasks": _table(
            60,
            rng,
            task_id=(LONG, lambda i: 2**60 + 2 * i if i else -5),
            **shared_columns,
            params=(TEXT, [None, '{"topics":', '{"topics":4}']),
            resume_data=resume_data,
            created_at=(TIME, TIMES),
        ),
        "task_changes": _with_duplicates(change_log, rng),
    }


def _patch_table(rng: random.Random) -> dict[str, pa.Table]:
    patches = _table(
        900,
        rng,
        seq=(LONG, lambda i: 3 * i - 50),
        index_name=(TEXT, ["articles"] * 5 + ["new"]),
        doc_id=(LONG, lambda _: rng.randint(-3, 150)),
        sent_at=(TIME, TIMES),
        payload=(TEXT, NESTED_PAYLOADS * 3 + PAYLOADS[:9] + ['{"meta":null}']),
    )
    return {"doc_patches": _with_duplicates(patches, rng)}


def write(output_dir: Path, empty: bool = False) -> str:
    """Write all tables to ``output_dir`` as Parquet. If ``empty`` is set, write only their schemas."""
    rng = random.Random(7)
    for name, table in (
        _text_tables(rng) | _store_tables(rng) | _task_tables(rng) | _patch_table(rng)
    ).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
