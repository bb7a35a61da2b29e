"""Entity change history across exports.

Records can be heavily skewed towards one URI, so history is computed using
`with_preceding_aggregates` rather than a window partitioned only by URI.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from linernotes.functions.records import fields_digest
from linernotes.model import RECORD_ORDER, TOP_RATING
from linernotes.operators.ordering import (
    number_rows,
    previous,
    sum_before,
    with_preceding_aggregates,
)
from linernotes.sources.scratch import stage
from linernotes.sources.tables import read_table


def _distinct_observations(records: DataFrame, value: Column) -> DataFrame:
    """Select each non-null `value` with its URI and ordering columns, dropping duplicate rows."""
    observations = records.select("uri", *RECORD_ORDER, value.alias("value"))
    return observations.filter(col("value").isNotNull()).distinct()


def build_name_history(records: DataFrame) -> DataFrame:
    """Collapse a URI's consecutive records with the same name into SCD2 validity intervals."""
    names = _distinct_observations(records, col("name")).withColumn("one", lit(1))
    with_previous = with_preceding_aggregates(
        names,
        ["uri"],
        RECORD_ORDER,
        before=previous("value"),
        position=sum_before("one"),
    )
    version_starts = with_previous.filter(
        ~col("value").eqNullSafe(col("before"))
    ).select("uri", "position", col("value").alias("name"), "exported_at")
    history_ends = names.groupBy("uri").agg(count("*").alias("position"))
    # A version is valid until the next boundary: the next version's start or the end of history.
    boundaries = stage(
        version_starts.unionByName(history_ends, allowMissingColumns=True)
    ).withColumns(
        {"boundary": struct("position", "name", "exported_at"), "one": lit(1)}
    )
    intervals = with_preceding_aggregates(
        boundaries,
        ["uri"],
        ["position"],
        start=previous("boundary"),
        number=sum_before("one"),
    )
    return intervals.filter(col("start").isNotNull()).select(
        "uri",
        col("number").cast("int").alias("version_no"),
        "start.name",
        col("start.exported_at").alias("valid_from"),
        col("exported_at").alias("valid_to"),
        (col("position") - col("start.position")).alias("n_records"),
    )


def find_rating_changes(records: DataFrame, threshold: int = TOP_RATING) -> DataFrame:
    """Return each rating change and whether it `entered` or `left` the range `>= threshold`."""
    old, new = col("old_value"), col("value")
    ratings = _distinct_observations(records, col("rating_value"))
    with_previous = with_preceding_aggregates(
        ratings, ["uri"], RECORD_ORDER, old_value=previous("value")
    )
    crossing = (
        when((old < threshold) & (new >= threshold), "entered")
        .when((new < threshold) & (old >= threshold), "left")
        .otherwise("none")
    )
    return number_rows(
        with_previous.filter(old != new), ["uri"], RECORD_ORDER, "earlier"
    ).select(
        col("uri").alias("rating_uri"),
        (col("earlier") + 1).cast("int").alias("revision_no"),
        col("exported_at").alias("changed_at"),
        old,
        new.alias("new_value"),
        crossing.alias("crossing"),
    )


def measure_overlap(records: DataFrame) -> DataFrame:
    """Count each export run's new, changed and unchanged records against their previous version."""
    digests = _distinct_observations(records, fields_digest())
    with_previous = with_preceding_aggregates(
        digests, ["uri"], RECORD_ORDER, before=previous("value")
    )
    return with_previous.groupBy("run_id").agg(
        F.min("exported_at").alias("started_at"),
        count("*").alias("n_records"),
        count_distinct("uri").alias("n_entities"),
        count_if(col("before").isNull()).alias("n_new"),
        count_if(col("before") != col("value")).alias("n_changed"),
        count_if(col("before") == col("value")).alias("n_repeated"),
    )


def entity_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of artists, albums, labels and authors as validity intervals."""
    return build_name_history(read_table(spark, data_dir, "entity_records"))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ratings that changed between exports, and whether that affects the playlist."""
    return find_rating_changes(read_table(spark, data_dir, "entity_records"))


def export_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each export run is new, changed or repeated from earlier runs."""
    return measure_overlap(read_table(spark, data_dir, "entity_records"))
