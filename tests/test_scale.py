"""Tests for query plan properties that affect performance on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from linernotes.models import segments
from linernotes.operators import feed
from linernotes.operators.joins import skew_join, tiled_join
from linernotes.operators.triples import build_distinct_triples
from linernotes.plans import entity_store, top_albums
from linernotes.plans.artist_network import build_lineup_pairs
from linernotes.queries import QUERIES
from linernotes.sources import jsonld, store
from linernotes.sources.tables import read_table
from tests.support import (
    with_line_numbers,
    make_record,
    collect_sorted_values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "99",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plain_skew_handling(settings):
    """Use Spark's default AQE skew join handling, with thresholds lowered for the test data."""
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


def test_skew_join_splits_hot_key_between_aggregations(
    spark, plain_skew_handling, plan_of
):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("value")
    )
    min_values_df = facts_df.groupBy("key").agg(F.min("value").alias("least"))

    def is_skew_optimized(joined_df):
        result_df = joined_df.groupBy("key").agg(count_if(col("value") > col("least")))
        result_df.collect()
        return "skew=true" in plan_of(result_df)

    assert is_skew_optimized(skew_join(facts_df, min_values_df, "key"))
    assert not is_skew_optimized(facts_df.join(min_values_df, "key"))


def test_sql_join_handles_skew_from_placeholder_artist(
    spark, plain_skew_handling, plan_of, tmp_path
):
    albums = [
        make_record(f"album/{n}", "MusicAlbum", by_artist=["various"])
        for n in range(3000)
    ]
    records = with_line_numbers([*albums, make_record("various", "MusicGroup")])
    data_dir = write_tables(tmp_path, entity_records=records)
    links_df = QUERIES["album_search_links_sql"](spark, data_dir)
    assert len(links_df.collect()) == 3000
    assert "skew=true" in plan_of(links_df)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="both int and bigint"):
        skew_join(spark.range(5).selectExpr("int(id) AS id"), spark.range(5), "id")


def test_large_lineup_pairs_are_distributed_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    pairs_df = build_lineup_pairs(spark.sql("SELECT sequence(1, 2000) AS artists"))
    partition_sizes = collect_sorted_values(
        pairs_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 1_999_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_k_means_is_distributed_across_tasks(spark, small_data, monkeypatch):
    original_fit = segments._best_centres
    nonempty_partition_counts = []

    def fit_spy(points_df, starts):
        nonempty_partition_counts.append(
            points_df.select(spark_partition_id()).distinct().count()
        )
        return original_fit(points_df, starts)

    monkeypatch.setattr(segments, "_best_centres", fit_spy)
    QUERIES["artist_segments"](spark, small_data)
    assert min(nonempty_partition_counts) > 4


def test_review_triple_patterns_share_partitioning(
    spark, small_data, plan_of, monkeypatch
):
    plans = []

    def number_rows_stub(df, *_):
        plans.append(plan_of(df))
        return df.withColumn("pos", lit(0))

    monkeypatch.setattr(top_albums, "number_rows", number_rows_stub)
    top_albums.rank_albums(read_table(spark, small_data, "graph_triples"), 650)
    # One shuffle for each of the seven triple patterns, plus three for joins on non-review keys.
    assert plans[0].count("Exchange") == 10


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(400).select(greatest("id", lit(389)), "id").toDF("key", "a")
    right_df = left_df.toDF("key", "b")
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert collect_sorted_values(joined_df, "a", "b") == collect_sorted_values(
        left_df.join(right_df, "key"), "a", "b"
    )
    partition_sizes = collect_sorted_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("name", ["top_reviews", "album_search_links_sql"])
def test_review_queries_use_equi_joins_and_column_pruning(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert not re.search("NestedLoop|Cartesian|Python", plan)
    assert "record_label" not in "".join(re.findall("ReadSchema: .*", plan))


def test_top_reviews_filters_are_pushed_down(spark, small_data, plan_of):
    plan = plan_of(QUERIES["top_reviews"](spark, small_data))
    assert "GreaterThanOrEqual(rating_value,650)" in plan
    assert "GreaterThanOrEqual(date_published,1979-01-01)" in plan


def test_feed_to_triples_uses_one_scan_and_one_shuffle(spark, small_data, plan_of):
    records_df = feed.entity_records(
        feed.explode_results(read_table(spark, small_data, "feed_pages"))
    )
    plan = plan_of(build_distinct_triples(records_df))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_filters_do_not_duplicate_json_parsing(spark, small_data, plan_of):
    lines_df = jsonld.parse_lines(read_table(spark, small_data, "entity_lines"))
    filtered_df = lines_df.filter(
        "verdict = 'loaded' AND rating_value > 5 AND name IS NULL"
    )
    # One from_json for all lines, one for lines with ambiguous strings, and one for invalid lines.
    assert (
        plan_of(filtered_df).count("from_json")
        == plan_of(lines_df).count("from_json")
        == 3
    )


def test_loading_raw_files_does_not_shuffle_records(
    spark, export_files, plan_of, tmp_path
):
    assert "Exchange" not in plan_of(
        jsonld.load_records(spark, export_files, str(tmp_path))
    )


def test_upsert_shuffles_and_stages_incoming_records_once(
    spark, awkward_data, plan_of, monkeypatch
):
    original_stage, plans = store.stage, []

    def stage_spy(df):
        plans.append(plan_of(df))
        return original_stage(df)

    for module in (entity_store, store):
        monkeypatch.setattr(module, "stage", stage_spy)
    QUERIES["entity_store_upsert"](spark, awkward_data)
    # One shuffle for the incoming records, and one for the stored records' timestamps.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]
