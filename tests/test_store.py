"""Test output publishing and the shared directory used for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame

from tallymap.errors import InputError
from tallymap.session import literal_table, materialize, scratch_folder, shared_folder
from tests.support import to_multiset, read_csv_export


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, "day string, n int")


def test_new_version_supersedes_previous_version(store, rows):
    table = store.table("t")
    initial_df = table.replace(rows(("a", 1)))
    table.replace(initial_df.selectExpr("day", "n + 1 AS n"))
    assert to_multiset(table.read()) == {("a", 2): 1}
    assert table.superseded_versions() == [f"{table.path}/_versions/version=1"]


def test_export_replaces_previous_export_and_preserves_unmanaged_files(store, rows):
    store.export("e", rows(("a", 1), ("b", 2)))
    unmanaged_file = Path(store.root, "e", "notes.txt")
    unmanaged_file.write_text("mine")
    store.export("e", rows(("c", 3)))
    assert read_csv_export(store, "e") == [{"day": "c", "n": "3"}]
    assert unmanaged_file.read_text() == "mine"


def test_direct_read_never_combines_versions(spark, store, rows):
    for version in (1, 2):
        store.export_file("small", rows(("a", version), ("b", version)).repartition(2))
        store.export("large", rows(("a", version)))
        store.table("t").replace(rows(("a", version)))
    with pytest.raises(SparkRuntimeException):
        store.export_file(
            "small", store.table("t").read().filter("raise_error('stopped') IS NULL")
        )

    assert to_multiset(spark.read.csv(f"{store.root}/small", header=True)) == {
        ("a", "2"): 1,
        ("b", "2"): 1,
    }
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.csv(f"{store.root}/large", header=True)
    with pytest.raises(Exception, match="READ_THROUGH_TALLYMAP_STORE"):
        spark.read.schema(rows().schema).parquet(f"{store.root}/t").collect()


def test_failed_write_preserves_current_version(store, rows):
    table = store.table("t")
    initial_df = table.replace(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(initial_df.filter("raise_error('stopped') IS NULL"))
    assert to_multiset(table.read()) == {("a", 1): 1}
    assert to_multiset(table.replace(rows(("b", 2)))) == {("b", 2): 1}


def test_only_selected_partitions_are_overwritten_or_cleared(store, rows):
    table = store.table("t", partition_by="day")
    files_before = table.replace(
        rows(("2020-01-01", 1), ("2021-01-01", 2), ("2022-13-99", 3))
    ).inputFiles()
    table.replace_partitions(rows(("2020-01-01", 9)), ["2020-01-01", "2021-01-01"])
    updated_df = table.read()
    assert to_multiset(updated_df) == {("2020-01-01", 9): 1, ("2022-13-99", 3): 1}
    assert {path for path in files_before if "2022-13-99" in path} < set(
        updated_df.inputFiles()
    )
    assert table.superseded_versions() == []


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_replayed_batch_is_merged_exactly_once(store, rows, partition_by):
    table = store.table("t", partition_by)
    table.create_if_missing(rows().schema)
    for batch_id, change in [
        (0, ("a", 1)),
        (0, ("a", 1)),
        (1, ("b", 2)),
        (1, ("b", 2)),
        (2, ("a", 1)),
    ]:
        table.merge(rows(change), DataFrame.unionByName, batch_id)
    assert to_multiset(table.read()) == {("a", 1): 2, ("b", 2): 1}


def test_merge_rejects_stale_batch_id_after_checkpoint_loss(store, rows):
    table = store.table("t")
    table.replace(rows(("a", 1)), batch_id=5)
    with pytest.raises(InputError, match="checkpoint"):
        table.merge(rows(("a", 1)), DataFrame.unionByName, batch_id=0)


def test_reading_missing_table_raises_input_error(store):
    with pytest.raises(InputError, match="Nothing has been stored"):
        store.table("missing").read()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "x").startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
