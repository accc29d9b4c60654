"""Tests for text file sources, versioned and layered tables, exports and the checkpoint directory."""

from types import SimpleNamespace

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from topicloom.sources import filesystem, layers
from topicloom.sources.contents import REMOVED, REPLACE, SUM
from topicloom.sources.exports import export_top_terms, read_exported_terms
from topicloom.sources.text_files import read_text_files
from topicloom.sources.versions import VersionedTable
from topicloom.sources.workspace import (
    materialize,
    get_checkpoint_dir,
    short_lived_results,
)

FILES = {
    "a.txt": "﻿one\r\ntwo\n",
    "copy.txt": "﻿one\r\ntwo\n",
    "old/a+b top%20.gz": "größe",
    "old/x=1/none": " ",
}


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "my texts%"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return root


@pytest.mark.parametrize(
    ("location", "names"),
    [
        ("", list(FILES)),
        ("/", list(FILES)),
        ("/a.txt", ["a.txt"]),
        ("/*.txt", ["a.txt", "copy.txt"]),
        ("/{a,none}.t?t", ["a.txt"]),
        ("/o*/*.gz", ["old/a+b top%20.gz"]),
    ],
)
def test_reads_file_directory_or_glob_verbatim(spark, folder, location, names):
    expected = [(name, FILES[name], len(FILES[name].encode())) for name in names]
    assert_same_rows(read_text_files(spark, f"{folder}{location}"), expected)


def test_path_filter_prunes_other_files(spark, folder):
    files_df = read_text_files(spark, str(folder))
    (folder / "copy.txt").unlink()
    assert collect_tuples(files_df.filter("path = 'old/a+b top%20.gz'")) == [
        ("old/a+b top%20.gz", "größe", 7)
    ]


def test_reads_all_files_by_default_and_optionally_skips_hidden_files(
    spark, tmp_path, caplog
):
    visible = {"empty.txt": "", "e._COPYING_": "e"}
    hidden = {"_notes.txt": "n", "_drafts/c.txt": "c", ".d.txt": "d"}
    (tmp_path / "_drafts").mkdir()
    for name, content in (visible | hidden).items():
        (tmp_path / name).write_text(content)
    assert (
        dict(collect_tuples(read_text_files(spark, str(tmp_path)).drop("n_bytes")))
        == visible | hidden
    )
    assert (
        dict(
            collect_tuples(
                read_text_files(spark, str(tmp_path), skip_hidden=True).drop("n_bytes")
            )
        )
        == visible
    )
    assert "3 hidden files" in caplog.text
    with pytest.raises(FileNotFoundError):
        read_text_files(spark, str(tmp_path / "missing"))


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # Synthetic file encoded as Latin-1 instead of UTF-8.
    (tmp_path / "latin.txt").write_bytes(b"caf\xe9")
    assert collect_tuples(read_text_files(spark, str(tmp_path))) == [
        ("latin.txt", "caf�", 4)
    ]


def test_failed_write_preserves_previous_version_and_retry_succeeds(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.publish(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('stopped midway')) AS id"
            )
        )
    assert table.read().count() == 3
    table.publish(table.read().filter("id > 0"))
    assert_same_rows(table.read(), [(1,), (2,)])
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("n_buckets", [1, 3])
def test_layered_table_upserts_and_deletes_by_key_and_compacts(
    spark, tmp_path, monkeypatch, n_buckets
):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    table = layers.LayeredTable(
        str(tmp_path),
        make_df(("kept", 0), (None, 0), ("gone", 0)),
        REPLACE,
        ["key"],
        n_buckets,
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        changes_df = make_df(
            (None, batch_id),
            (f"new{batch_id % 2}", batch_id),
            *[("gone", 0)] * (batch_id == 1),
        )
        table.add(changes_df.withColumn(REMOVED, changes_df.key == "gone"), batch_id)
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert (
        max(
            map(
                len,
                versioned_table.contents(versioned_table.current_path()).parts.values(),
            )
        )
        <= 3
    )
    assert_same_rows(
        versioned_table.read(), [("kept", 0), (None, 4), ("new0", 4), ("new1", 3)]
    )
    assert_same_rows(
        table.read(before=3), [("kept", 0), (None, 2), ("new0", 2), ("new1", 1)]
    )
    assert_same_rows(table.read(keys=make_df(("new0", 0)).select("key")), [("new0", 4)])


def test_single_key_update_reads_and_writes_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 1)
    base_df = spark.range(200).selectExpr("id", "1L AS n")
    table = layers.LayeredTable(str(tmp_path), base_df, SUM, ["id"], n_buckets=8)
    update_df = base_df.filter("id = 5")
    for expected_buckets in (8, 1, 1, 1):
        table.add(update_df)
        assert (
            len(list(max(tmp_path.iterdir()).glob("key_bucket=*"))) == expected_buckets
        )
    result_df = table.read(keys=update_df.select("id"))
    assert collect_tuples(result_df) == [(5, 5)]
    assert len({file.split("/")[-2] for file in result_df.inputFiles()}) == 1


def test_repeated_appends_prune_old_versions_but_retain_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    layers.LayeredTable(str(tmp_path), spark.range(0)).add(spark.range(1))
    reopened_table = layers.LayeredTable(str(tmp_path), spark.range(0))
    for i in range(1, 50):
        reopened_table.add(spark.range(i, i + 1, numPartitions=1))
    version_numbers = [
        version.number for version in VersionedTable(spark, str(tmp_path)).versions()
    ]
    assert len(version_numbers) <= 10 and version_numbers[-1] == 0
    assert_same_rows(
        VersionedTable(spark, str(tmp_path)).read(), [(i,) for i in range(50)]
    )
    assert reopened_table.read(before=49).count() == 49


def test_temporary_results_are_cleaned_up(spark):
    initial_entries = filesystem.list_names(spark, get_checkpoint_dir(spark))
    with short_lived_results(spark):
        assert materialize(spark.range(3)).count() == 3
    assert set(filesystem.list_names(spark, get_checkpoint_dir(spark))) <= set(
        initial_entries
    )


def test_export_preserves_special_characters_and_overwrites_previous_export(
    spark, tmp_path
):
    def export_and_read(*rows):
        export_top_terms(
            spark.createDataFrame(
                rows, "topic int, rank int, term string, weight double"
            ),
            str(tmp_path),
        )
        return read_exported_terms(spark, str(tmp_path))

    special_term = 'a"%s\\é'
    exported_df = export_and_read((0, 1, "Topic", 0.1), (1, 1, special_term, 1e-30))
    assert_same_rows(exported_df, [(0, 1, "Topic", 0.1), (1, 2, special_term, 1e-30)])
    assert collect_tuples(export_and_read((0, 1, "only", 1.0))) == [(0, 1, "only", 1.0)]


@pytest.mark.parametrize(
    ("master", "setting"),
    [("yarn", "hdfs:///shared"), ("local[2]", None), ("yarn", None)],
)
def test_checkpoint_dir_is_required_except_in_local_mode(master, setting):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    if master == "yarn" and setting is None:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(session)
    else:
        assert (
            get_checkpoint_dir(session)
            == (setting or checkpoint_dirs[0])
            == checkpoint_dirs[0]
        )
