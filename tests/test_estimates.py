"""Tests that validate sketch estimates and sampling against exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from linernotes.model import LINK_FIELDS
from linernotes.plans.entity_extracts import sample_reviews
from linernotes.plans.sketches import find_heavy_hitters
from linernotes.queries import QUERIES
from linernotes.sources.jsonld import read_written_records
from linernotes.sources.tables import read_table
from tests.support import collect_dicts, query_sql_term, collect_sorted_values


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_entity_counts(spark, data_dir):
    uris = defaultdict(list)
    for row in query_sql_term(data_dir, "stored_records"):
        uris[row["exported_at"].date().replace(day=1), row["kind"]].append(row["uri"])

    rows = collect_dicts(QUERIES["approx_entity_counts"](spark, data_dir))
    assert sorted((row["month_start"], row["kind"]) for row in rows) == sorted(uris)
    for row in rows:
        month_uris = uris[row["month_start"], row["kind"]]
        uris_to_date = [
            uris[m, k] for m, k in uris if k == row["kind"] and m <= row["month_start"]
        ]
        assert row["n_records"] == len(month_uris)
        assert (
            row["approx_entities"],
            row["approx_entities_to_date"],
        ) == pytest.approx(
            (len(set(month_uris)), len(set().union(*uris_to_date))), rel=0.03
        )


def test_rating_quantiles(spark, as_if_large, data_dir):
    ratings = defaultdict(list)
    for review in query_sql_term(data_dir, "rated_reviews"):
        for label in ["all", *review["labels"]]:
            ratings[label].append(review["rating"])

    rows = collect_dicts(QUERIES["approx_rating_quantiles"](spark, data_dir))
    assert sorted(row["label_uri"] for row in rows) == sorted(ratings)
    for row in rows:
        group = ratings[row["label_uri"]]
        assert row["n_reviews"] == len(group)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in group
            assert 100 * sum(rating < estimate for rating in group) <= (
                percentile + 1
            ) * len(group)
            assert 100 * sum(rating <= estimate for rating in group) >= (
                percentile - 1
            ) * len(group)


def assert_heavy_hitters(result_df, counts):
    total = counts.total()
    estimates = dict(collect_sorted_values(result_df, "uri", "approx_records"))
    assert set(collect_sorted_values(result_df, "total_records")) == {total}
    assert {
        uri for uri, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for uri, estimate in estimates.items():
        assert counts[uri] >= 0.001 * total >= abs(estimate - counts[uri])


def test_heavy_hitters(spark, data_dir):
    counts = Counter(row["uri"] for row in query_sql_term(data_dir, "stored_records"))
    assert_heavy_hitters(QUERIES["approx_heavy_entities"](spark, data_dir), counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(300_000, numPartitions=12).selectExpr("""CASE id % 10
            WHEN 0 THEN concat('just heavy ', id % 500)
            WHEN 1 THEN concat('just light ', id % 1010)
            ELSE string(id)
        END AS uri""")
    assert_heavy_hitters(
        find_heavy_hitters(records_df),
        Counter(collect_sorted_values(records_df, "uri")),
    )


def test_sample_contains_ten_percent_of_reviews_and_all_reachable_entities(
    spark, data_dir
):
    records_by_uri = {
        row["uri"]: row for row in query_sql_term(data_dir, "current_records")
    }
    sample_df = QUERIES["review_graph_sample"](spark, data_dir)
    reachable_uris = collect_sorted_values(sample_df.filter("picked"), "uri")
    n_reviews = sum(row["kind"] == "Review" for row in records_by_uri.values())
    assert {records_by_uri[uri]["kind"] for uri in reachable_uris} == {"Review"}
    assert abs(len(reachable_uris) - n_reviews / 10) <= 4 * math.sqrt(0.09 * n_reviews)

    for uri in reachable_uris:
        for value in (records_by_uri[uri][field.name] for field in LINK_FIELDS):
            targets = set(value if isinstance(value, list) else [value])
            reachable_uris.extend(
                (targets & records_by_uri.keys()).difference(reachable_uris)
            )
    expected = [
        (uri, records_by_uri[uri]["kind"], records_by_uri[uri]["name"])
        for uri in sorted(reachable_uris)
    ]
    assert collect_sorted_values(sample_df, "uri", "kind", "name") == expected


def test_written_sample_ignores_row_order_and_duplicates(spark, small_data, tmp_path):
    records_df = read_table(spark, small_data, "entity_records")
    sample_df = sample_reviews(records_df, f"{tmp_path}/first")
    sample_reviews(records_df.union(records_df).repartition(5), f"{tmp_path}/second")
    written_df = read_written_records(spark, f"{tmp_path}/second")
    assert collect_sorted_values(written_df, "uri") == collect_sorted_values(
        sample_df, "uri"
    )
