"""Test that per-task memory stays bounded: shuffle partition size must not grow with the input.

No task may sort a whole input split of entity records, which is far larger in memory than on disk.
"""

import re

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from linernotes.operators import entities, graphs, similarity
from linernotes.plans import entity_extracts, graph_store, matching
from linernotes.queries import QUERIES
from linernotes.sources.store import Table
from linernotes.sources.tables import read_table, read_table_stream
from linernotes.streaming.entities import start_entity_upsert
from tests.support import (
    with_line_numbers,
    make_record,
    make_review_records,
    collect_sorted_values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def first_step(capsys, settings):
    """Return a function that finds the first `Sort` or `Exchange` after the entity records scan."""
    settings({"spark.sql.maxMetadataStringLength": "9999"})

    def find_first_sort_or_exchange(explainable):
        explainable.explain()
        plan = capsys.readouterr().out
        plan_prefix = plan[: plan.rindex("entity_records.parque")]
        *operators, (parent_indent, _) = re.findall(
            r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", plan_prefix, re.MULTILINE
        )
        for indent, operator in reversed(operators):
            if len(indent) < len(parent_indent):
                parent_indent = indent
                if operator in ("Sort", "Exchange"):
                    return operator
        return None

    return find_first_sort_or_exchange


def test_diff_snapshots_shuffles_before_sorting(spark, awkward_data, first_step):
    records_df = read_table(spark, awkward_data, "entity_records")
    snapshot_times = (graph_store.OLD_SNAPSHOT_TIME, graph_store.NEW_SNAPSHOT_TIME)
    assert (
        first_step(graph_store.diff_snapshots(records_df, *snapshot_times))
        == "Exchange"
    )


@pytest.fixture
def snapshot_steps(first_step, monkeypatch):
    """Record the `first_step` result for each snapshot staged during the test."""
    original_stage, operators = entities.stage, []

    def spy_stage(df):
        operators.append(first_step(df))
        return original_stage(df)

    monkeypatch.setattr(entities, "stage", spy_stage)
    return operators


def test_review_graph_sample_shuffles_before_sorting(
    spark, awkward_data, snapshot_steps
):
    QUERIES["review_graph_sample"](spark, awkward_data)
    assert snapshot_steps == ["Exchange"]


def test_entity_upsert_stream_shuffles_before_sorting(
    spark, awkward_data, first_step, tmp_path
):
    records_df = read_table_stream(spark, awkward_data, "entity_records")
    query = start_entity_upsert(records_df, str(tmp_path))
    query.awaitTermination()
    assert first_step(query) == "Exchange"


def test_orphan_entities_shuffles_before_sorting(spark, awkward_data, snapshot_steps):
    QUERIES["orphan_entities"](spark, awkward_data)
    assert snapshot_steps == ["Exchange"]


@pytest.fixture
def small_tasks(settings):
    """Configure too few shuffle partitions and scale task sizes down to the test data."""
    settings(
        {
            "linernotes.shuffle.taskBytes": "200000",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


def count_rows_per_partition(df):
    return collect_sorted_values(df.groupBy(spark_partition_id()).count(), "count")


def count_rows_per_file(df):
    return collect_sorted_values(df.groupBy(input_file_name()).count(), "count")


def test_remove_orphans_distributes_large_input_across_tasks(
    spark, small_tasks, tmp_path
):
    live_records = [
        record for n in range(3000) for record in make_review_records(f"review/{n}")
    ]
    all_records = with_line_numbers([*live_records, make_record("lost", "MusicGroup")])
    records_df = read_table(
        spark, write_tables(tmp_path, entity_records=all_records), "entity_records"
    )
    orphans_df = entity_extracts.remove_orphans(records_df, f"{tmp_path}/live")
    assert orphans_df.collect() == [("lost", "MusicGroup", None, 0)]
    rows_per_task = count_rows_per_file(Table(spark, f"{tmp_path}/live").read())
    assert sum(rows_per_task) == len(live_records)
    assert max(rows_per_task) < 1500


def test_graph_traversal_distributes_large_input_across_tasks(spark, small_tasks):
    edges_df = spark.range(20_000).selectExpr(
        "sha(string(id)) AS src", "md5(string(id)) AS dst"
    )
    conf_before = spark.conf.getAll
    rows_per_task = count_rows_per_file(
        graphs.find_reachable_nodes(edges_df, edges_df.selectExpr("src AS node"))
    )
    assert sum(rows_per_task) == 40_000
    assert max(rows_per_task) < 10_000
    assert spark.conf.getAll == conf_before


def test_name_matching_distributes_large_input_across_tasks(
    spark, small_tasks, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition
    max_partition_fraction = {}

    def spy_repartition(df, *args):
        repartitioned_df = original_repartition(df, *args)
        if args[-1] in ("id", "high_tile"):
            rows_per_task = count_rows_per_partition(repartitioned_df)
            max_partition_fraction[args[-1]] = max(rows_per_task) / sum(rows_per_task)
        return repartitioned_df

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    name_expr = "concat(md5(string(id % 4000)), if(id < 4000, '', 's')) AS name"
    artists_df = spark.range(4002).selectExpr(
        "string(id) AS uri", "'MusicGroup' AS kind", name_expr
    )
    pairs_df = matching.match_artists_by_name(artists_df)
    assert collect_sorted_values(pairs_df, "artist_a", "artist_b") == [
        ("0", "4000"),
        ("1", "4001"),
    ]
    assert max_partition_fraction["id"] < 0.2
    assert max_partition_fraction["high_tile"] < 0.2
