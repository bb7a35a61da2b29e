"""Test block-wise ordering operators against window functions, including groups spanning blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lit,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from linernotes.operators import ordering
from linernotes.operators.ordering import (
    get_latest_rows,
    max_before,
    number_rows,
    previous,
    sum_before,
    with_preceding_aggregates,
)
from tests.support import assert_same_table, collect_sorted_values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return an unsorted, skewed DataFrame in which half the rows share one key."""
    return spark.range(4000).select(
        when(col("id") % 2 == 0, 50).otherwise(col("id") % 101).alias("key"),
        xxhash64("id").alias("time"),
        (xxhash64("id", lit(1)) % 100_000).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows(rows, keys):
    expected = row_number().over(Window.partitionBy(*keys).orderBy(desc("time"))) - 1
    assert_same_table(
        number_rows(rows, keys, [desc("time")], "n").toArrow(),
        rows.withColumn("n", expected.cast("bigint")).toArrow(),
    )


def test_tied_rows_get_unique_row_numbers(rows):
    assert collect_sorted_values(number_rows(rows, [], ["key"], "n"), "n") == list(
        range(4000)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_preceding_aggregates(rows, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {
            "total": zeroifnull(F.sum("value").over(preceding_window)),
            "best": F.max("value").over(preceding_window),
            "last": last("value").over(preceding_window),
        }
    )
    aggregates = {"total": sum_before, "best": max_before, "last": previous}
    actual_df = with_preceding_aggregates(
        rows, keys, ["time"], **{name: agg("value") for name, agg in aggregates.items()}
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_get_latest_rows_returns_whole_row_including_nulls(spark):
    versions_df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None)], ["key", "time", "name"]
    )
    assert get_latest_rows(versions_df, ["key"], ["time"]).collect() == [("a", 2, None)]


def test_get_latest_rows_prunes_hot_key_versions_and_duplicates_before_shuffle(spark):
    key_expr = "if(id < 1000, id + 2, id % 2) AS key"
    df = spark.range(200_000).selectExpr(
        key_expr, "if(id % 2 = 0, id, 7) AS time", "'x' AS name"
    )
    df = df.union(spark.sql("SELECT NULL, id, NULL FROM range(3000)"))
    expected = [(None, 2999, None), (0, 199_998, "x"), (1, 7, "x")]
    expected += [(n + 2, 7 if n % 2 else n, "x") for n in range(1000)]
    assert get_latest_rows(df, ["key"], ["time"]).orderBy("key").collect() == expected
    versions_df = df.selectExpr("key", "struct(time, name) AS _version")
    assert ordering._prune_hot_key_versions(versions_df, ["key"]).count() < 20_000
