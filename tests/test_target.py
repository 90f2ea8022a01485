"""Tests for Target commits, write modes and reads, and for scratch table cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rulefold.session import (
    map_concurrently,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import DELETED, Table, Target
from tests.support import make_df, collect_row_counts


@pytest.fixture
def pairs(spark):
    return lambda *kv_pairs: make_df(spark, "key value", *map(tuple, kv_pairs))


def read_committed_rows(target, table_name):
    reopened = Target(target.spark, target.folder.path)
    return sorted("".join(row) for row in reopened.read(table_name).collect())


def test_commit_appends_replaces_upserts_and_cascades(target, pairs):
    for df, child_df in [
        (pairs("a1", "b1", "c1"), pairs("ax", "ay", "bx", "cx")),
        (pairs("a2", "c2"), pairs("az")),
    ]:
        target.commit(
            {
                "appended": Table(df),
                "replaced": Table(df, replace=True),
                "keyed": Table(df, key=["key"]),
                "following": Table(child_df, follows="keyed"),
            }
        )
    assert read_committed_rows(target, "appended") == ["a1", "a2", "b1", "c1", "c2"]
    assert read_committed_rows(target, "replaced") == ["a2", "c2"]
    for _ in range(2):
        assert read_committed_rows(target, "keyed") == ["a2", "b1", "c2"]
        assert read_committed_rows(target, "following") == ["az", "bx"]
        target.compact(min_runs=2)


def test_delete_cascades_to_child_rows_and_key_can_be_reinserted(target, pairs):
    child_table = Table(pairs("ax", "bx"), follows="keyed")
    target.commit(
        {"keyed": Table(pairs("a1", "b1"), key=["key"]), "following": child_table}
    )
    target.commit(
        {"keyed": Table(pairs("a1").withColumn(DELETED, F.lit(True)), key=["key"])}
    )
    assert read_committed_rows(target, "keyed") == ["b1"]
    assert read_committed_rows(target, "following") == ["bx"]
    target.commit({"keyed": Table(pairs("a3"), key=["key"])})
    assert read_committed_rows(target, "keyed") == ["a3", "b1"]


def test_partial_writes_from_failed_commit_are_not_visible(target, pairs):
    target.commit({"rows": Table(pairs("a1"))})
    failing_df = pairs("b2").withColumn(
        "value", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        target.commit({"rows": Table(pairs("b2")), "other": Table(failing_df)})
    assert list(Path(target.path_of("rows", 2)).glob("part-*"))
    assert read_committed_rows(target, "rows") == ["a1"] and not target.has("other")

    target.commit({"rows": Table(pairs("b2"))})
    assert read_committed_rows(target, "rows") == ["a1", "b2"]


def test_reading_missing_table_requires_fallback_schema(target, pairs):
    assert target.read("rows", like=pairs("a1")).isEmpty()
    with pytest.raises(FileNotFoundError):
        target.read("rows")


def test_arbitrary_partition_values_round_trip(spark, target):
    names = [
        "045",
        "45",
        " a ",
        "a/b",
        "..",
        "50%2F",
        "*[?]{",
        "x=y:z",
        "é",
        "",
        "L" * 400,
        None,
    ]
    df = make_df(spark, "name", *[(name,) for name in names])
    target.commit({"rows": Table(df, FileLayout(folders=["name"]))})
    assert collect_row_counts(target.read("rows")) == collect_row_counts(df)
    assert len(list(Path(target.path_of("rows", 1)).glob("by_name=*"))) == len(names)
    for name in filter(None, names):
        assert collect_row_counts(target.read("rows", only={"name": name})) == {
            (name,): 1
        }


def test_csv_output_maps_partition_values_to_directories(spark, target):
    df = make_df(
        spark, "family value", ("é" * 100, "long"), ("", "empty"), ("a/b", "short")
    )
    layout = FileLayout("csv", ["family"], headers={"value": "Value"})
    target.commit({"rows": Table(df, layout)})
    for family, dir_name in target.read("rows_folders").collect():
        assert Path(
            target.path_of("rows", 1), f"by_family={dir_name}".replace("/", "%2F")
        ).is_dir()
        assert (
            family,
            target.read("rows", only={"family": family}).first().Value,
        ) in collect_row_counts(df)
    assert target.read("rows_folders").count() == 3


def test_partial_compaction_preserves_tombstones(spark, target, pairs):
    base_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "md5(string(id)) AS value"
    )
    tombstone_df = pairs("7x").withColumn(DELETED, F.lit(True))
    for df in (base_df, tombstone_df, pairs("8y")):
        target.commit({"keyed": Table(df, key=["key"])})
    target.compact(min_runs=2)
    df = target.read("keyed")
    assert {Path(file).parent.name for file in df.inputFiles()} == {"run=1", "run=4"}
    assert collect_row_counts(df.where("key IN ('7', '8')")) == {("8", "y"): 1}


def test_csv_round_trip_is_lossless(spark, target):
    values = ["007", " a ", "", None, 'q"', "a,b", "l\nm", "\\", "NA", "é"]
    df = make_df(spark, "key value", *[("k", value) for value in values])
    target.commit({"rows": Table(df, FileLayout("csv"))})
    assert collect_row_counts(target.read("rows")) == collect_row_counts(df)


def test_scratch_scope_cleans_up_only_its_own_tables(spark, pairs):
    def materialize_to_file(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    outer_file = materialize_to_file(pairs("a1"))
    with scratch_scope(spark):
        (scoped_file,) = map_concurrently(spark, materialize_to_file, [pairs("b2")])
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert outer_file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))


def test_release_deletes_only_scratch_tables(spark, pairs, tmp_path):
    pairs("a1").write.parquet(f"{tmp_path}/own")
    dfs = [materialize(pairs("a1")), spark.read.parquet(f"{tmp_path}/own")]
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    release(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
