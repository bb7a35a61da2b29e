"""Tests for table storage, publishing and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from linernotes.sources.scratch import (
    drop_staged,
    scratch_path,
    scratch_scope,
    stage,
    stage_bucketed,
)
from linernotes.sources.store import Table
from tests.support import SimulatedCrash, collect_sorted_values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table")


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "key string, value int"
    ).coalesce(1)


def content(table):
    """Return the table's sorted rows, asserting that a plain Parquet read returns the same."""
    table_rows = collect_sorted_values(table.read(), "key", "value")
    assert (
        collect_sorted_values(
            table.read().sparkSession.read.parquet(table.location), "key", "value"
        )
        == table_rows
    )
    return table_rows


def list_data_files(table):
    return set(Path(table.location).glob("commit=*/**/part-*"))


def test_read_raises_when_table_has_no_commits(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_overwrites_table_and_retains_superseded_data(spark, table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("a", 1)))
    table.replace(rows(("b", 2)))

    assert content(table) == [("b", 2)]
    assert collect_sorted_values(
        spark.read.parquet(f"{table.location}/_superseded/2"), "key"
    ) == ["a", "a"]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.replace(rows())
    assert table.read().dtypes == [("key", "string"), ("value", "int")]


@pytest.mark.parametrize("layout", [{}, {"partition_by": "key"}, {"bucket_by": "key"}])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, rows, layout):
    table = Table(spark, str(tmp_path), **layout)
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(rows(("a", 5), ("d/e", 6)), ["key"], replaced=rows(("a", 0), ("b", 0)))
    assert content(table) == [("a", 5), ("c", 4), ("d/e", 6)]
    table.upsert(rows(("b", 7)), ["key"], replaced=rows(("d/e", 0)))
    assert content(table) == [("a", 5), ("b", 7), ("c", 4)]


@pytest.mark.parametrize("renames, value", [(0, 1), (1, 2), (2, 2)])
def test_interrupted_replace_is_atomic(table, rows, stop_after, renames, value):
    table.replace(rows(("a", 1)))
    with stop_after(renames), pytest.raises(SimulatedCrash):
        table.replace(rows(("a", 2)))
    assert content(table) == [("a", value)]


def test_writes_are_idempotent_per_commit_number(table, rows):
    assert table.append(rows(("a", 1)), 0)
    assert table.upsert(rows(("a", 2)), ["key"], 1)
    assert not table.append(rows(("a", 1)), 0)
    assert not table.upsert(rows(("a", 3)), ["key"], 1)
    assert content(table) == [("a", 2)]


def test_upsert_and_lookup_access_only_matching_bucket(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), bucket_by="key")
    table.replace(rows(*((str(key), 0) for key in range(100))))
    files_before = list_data_files(table)
    for step in range(4):
        table.upsert(rows(("7", step)), ["key"])
    assert (
        len(files_before)
        == len(list_data_files(table))
        == len(files_before & list_data_files(table)) + 1
        == 8
    )
    assert content(table) == sorted((str(key), 3 * (key == 7)) for key in range(100))
    bucket_keys = collect_sorted_values(table.read(near=rows(("7", 0))), "key")
    assert "7" in bucket_keys and len(bucket_keys) < 25


def test_appends_are_compacted(table, rows):
    for step in range(20):
        table.append(rows(("a", step)), step)
    assert not table.append(rows(("a", 3)), 3)
    assert content(table) == [("a", step) for step in range(20)]
    assert len({file.parent for file in list_data_files(table)}) == 6


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = rows(("b", 2)).withColumn(
        "value", raise_error("lost executor").cast("int")
    )
    with pytest.raises(Exception, match="lost executor"):
        table.replace(failing_df)
    assert content(table) == [("a", 1)]


def test_missing_uses_null_safe_equality(table, rows):
    table.replace(rows(("a", None), (None, 1)))
    assert collect_sorted_values(
        table.missing(rows(("a", None), (None, 1), ("a", 1))), "value"
    ) == [1]


def test_staged_data_stays_in_checkpoint_dir_until_scope_exits(spark, rows):
    def get_first_input_file(staged_df):
        return Path(urlparse(staged_df.inputFiles()[0]).path)

    outer_scope_file = get_first_input_file(stage(rows(("a", 1))))
    with scratch_scope(spark):
        inner_scope_file = get_first_input_file(stage(rows(("a", 1))))
        assert inner_scope_file.exists()
    assert outer_scope_file.exists() and not inner_scope_file.exists()
    assert outer_scope_file.is_relative_to(
        urlparse(spark.conf.get("spark.checkpoint.dir", "/")).path
    )


def test_drop_staged_deletes_only_the_dropped_data(rows):
    retained_df = stage(rows(("a", 1)))
    dropped_df = stage(rows(("b", 2)))
    drop_staged(dropped_df)
    assert not Path(urlparse(dropped_df.inputFiles()[0]).path).exists()
    assert collect_sorted_values(retained_df, "key") == ["a"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_stage_bucketed_avoids_group_by_shuffle_and_leaves_no_catalog_table(spark):
    staged_df = stage_bucketed(spark.range(40).selectExpr("id % 4 AS key"), "key")
    counts_df = staged_df.groupBy("key").count()
    assert sorted(map(tuple, counts_df.collect())) == [(key, 10) for key in range(4)]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables(pattern="linernotes_stage_*") == []
