"""Test atomic warehouse commits and scratch storage in the cluster's shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dealwright.primitives.frames import create_literal_df
from dealwright.sources import warehouse as warehouse_module
from dealwright.sources.scratch import materialize, scratch_scope, get_shared_folder
from dealwright.sources.warehouse import (
    BUCKETS_SETTING,
    Append,
    Replace,
    Upsert,
    Warehouse,
)
from tests.support.compare import assert_same_rows, rows


@pytest.fixture
def pairs(spark):
    return lambda *records: create_literal_df(spark, records, "key string, value int")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Warehouse(spark, tmp_path)


def test_replace_supersedes_old_rows_without_deleting_files(pairs, reopen, tmp_path):
    old_df = reopen().store("t", pairs(("a", 1)))
    files_before = set(tmp_path.rglob("*"))
    reopen().store("t", pairs(("b", 2)))
    assert rows(reopen().read("t")) == [("b", 2)]
    assert rows(old_df) == [("a", 1)]
    assert files_before < set(tmp_path.rglob("*"))


def test_multi_table_commit_is_atomic(spark, pairs, reopen):
    reopen().commit({"t": Replace(pairs(("a", 1)))}, {"batch": 1})
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('stop'), id) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        reopen().commit(
            {"t": Append(pairs(("b", 2))), "u": Replace(failing_df)}, {"batch": 2}
        )
    assert rows(reopen().read("t")) == [("a", 1)]
    assert "u" not in reopen()
    assert reopen().current.marks == {"batch": 1}


def test_staged_tables_are_visible_only_to_their_writer(pairs, reopen):
    writer = reopen()
    staged = writer.stage({"t": Replace(pairs(("a", 1)))})
    assert rows(writer.read("t", staged)) == [("a", 1)]
    with pytest.raises(LookupError):
        reopen().read("t")


def test_conflicting_concurrent_commit_is_rejected(pairs, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.store("t", pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.store("t", pairs(("b", 2)))


def test_upserts_update_delete_and_reinsert_keys(
    spark, pairs, reopen, settings, monkeypatch
):
    def upsert(*records):
        changes_df = pairs(*records).selectExpr("*", "value IS NULL AS gone")
        reopen().commit({"t": Upsert(changes_df, ["key"], removed="gone")})

    settings({BUCKETS_SETTING: "1"})
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 4)
    initial_df = pairs(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("c", 5))
    reopen().commit({"t": Replace(initial_df, ["key"])})
    upsert(("a", 10), (None, 40), ("c", None), ("d", 6))
    upsert(("c", 50), ("d", None))
    expected = [("a", 10), ("b", 3), ("b", 3), (None, 40), ("c", 50)]
    assert_same_rows(rows(reopen().read("t")), expected)
    with pytest.raises(ValueError, match="compact"):
        reopen().locations("t")

    upsert(("e", 7))
    assert_same_rows(
        rows(spark.read.parquet(*reopen().locations("t"))), [*expected, ("e", 7)]
    )


def test_compaction_skips_unmodified_buckets(pairs, reopen, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 3)
    unchanged_rows = [(f"k{n}", n) for n in range(30)]
    reopen().commit({"t": Replace(pairs(("busy", 0), *unchanged_rows), ["key"])})
    locations_before = set(reopen().locations("t"))
    for value in (1, 2):
        reopen().commit({"t": Upsert(pairs(("busy", value)), ["key"])})
    assert (
        len(locations_before) == 3
        and len(locations_before & set(reopen().locations("t"))) == 2
    )
    assert_same_rows(rows(reopen().read("t")), [("busy", 2), *unchanged_rows])
    assert [Path(folder).name[:10] for folder in reopen().superseded()] == [
        f"{2:010}",
        f"{3:010}",
    ]


def test_repeated_appends_are_compacted(pairs, reopen, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for n in range(10):
        reopen().commit({"t": Append(pairs(("a", n)))})
        folder_counts.append(len(reopen().locations("t")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(rows(reopen().read("t")), [("a", n) for n in range(10)])


def test_append_rejects_schema_mismatch(spark, pairs, reopen):
    reopen().store("t", pairs(("a", 1)))
    with pytest.raises(ValueError, match="columns and types"):
        reopen().commit({"t": Append(spark.range(1))})


def test_warehouse_opens_at_latest_commit(reopen):
    for version in range(1, 20):
        reopen().commit({}, {"batch": version})
        assert reopen().current.number == reopen().current.marks["batch"] == version


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def stub_spark(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(stub_spark({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_spark({}))
