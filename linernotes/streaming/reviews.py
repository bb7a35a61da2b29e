"""Streaming jobs that join reviews to their linked records, regardless of arrival order.

Spark's stream-stream joins keep all rows for a key in one task's state, which skew from the
placeholder artist would overload, and the outer variants drop late data. State is therefore stored
in tables instead, and each micro-batch is joined only with the partitions it affects.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.lists import distinct_members
from linernotes.functions.times import MILLIS_PER_DAY, utc_day
from linernotes.operators.joins import skew_join, null_safe_anti_join
from linernotes.operators.top_reviews import (
    CURRENT_SEASON,
    ROLE_FIELDS,
    ROLES,
    Criteria,
    join_roles,
    matches_role,
    role_columns,
)
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table
from linernotes.sources.tables import read_table_stream
from linernotes.streaming.runner import deduplicate_stream, start_foreach_batch

_EXPECTED_LINKS = ("item_reviewed", "review_rating")
_ALERT_COLUMNS = ("review_uri", "exported_at", "field", "target_uri")


def _build_role_facts(records: DataFrame, criteria: Criteria) -> DataFrame:
    """Return one fact per record and matching `role`, nulling the fields that role does not use.

    Albums are exploded into one fact per artist.
    """
    roles = array_compact(
        array(*(when(matches_role(role, criteria), role) for role in ROLES))
    )

    def null_if_unused(field: str) -> Column:
        roles_using_field = [
            role for role, columns in ROLES.items() if field in columns.values()
        ]
        return when(col("role").isin(roles_using_field), col(field)).alias(field)

    return (
        records.withColumn("role", explode(roles))
        .select("role", *map(null_if_unused, ROLE_FIELDS))
        .withColumn("by_artist", explode_outer("by_artist"))
        .withColumn("by_artist", array("by_artist"))
    )


def _index_facts_by_uri(facts: DataFrame) -> DataFrame:
    """Explode each fact into one row per `found_by` lookup key: its own URI and each linked URI."""
    uris = concat(
        array("uri", "item_reviewed", "review_rating", "release_of"), "by_artist"
    )
    return facts.withColumn("found_by", explode(distinct_members(uris)))


def _split_by_role(facts: DataFrame) -> dict[str, DataFrame]:
    return {
        role: facts.filter(col("role") == role).select(role_columns(role))
        for role in ROLES
    }


def _find_affected_facts(
    facts_table: Table, new_facts: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the stored facts, by role, for all reviews affected by `new_facts`.

    Links are traversed backward to find the reviews, then forward to collect their facts.
    """

    def select_keys(facts: DataFrame, uri: Column | str) -> DataFrame:
        return facts.select(uri).toDF("found_by")

    def lookup_facts(role: str, *key_dfs: DataFrame) -> DataFrame:
        keys = reduce(DataFrame.union, key_dfs).distinct()
        matched_facts = skew_join(
            facts_table.read(near=keys), keys, "found_by", "left_semi"
        )
        return stage(_split_by_role(matched_facts)[role].distinct())

    albums = lookup_facts(
        "album", select_keys(new_facts["artist"], "artist_uri")
    ).union(new_facts["album"])
    releases = lookup_facts("release", select_keys(albums, "album_uri")).union(
        new_facts["release"]
    )
    reviews = lookup_facts(
        "review",
        select_keys(releases, "release_uri"),
        select_keys(new_facts["rating"], "rating_uri"),
        select_keys(new_facts["review"], "review_uri"),
    )
    releases = lookup_facts("release", select_keys(reviews, "release_uri"))
    albums = lookup_facts("album", select_keys(releases, "album_uri"))
    return {
        "review": reviews,
        "rating": lookup_facts("rating", select_keys(reviews, "rating_uri")),
        "release": releases,
        "album": albums,
        "artist": lookup_facts("artist", select_keys(albums, explode("artist_uris"))),
    }


def start_top_reviews(
    records: DataFrame,
    output: str,
    interval: str | None = None,
    criteria: Criteria = CURRENT_SEASON,
) -> StreamingQuery:
    """Append each top review to the table at `output` once all five of its records have arrived."""
    output_table = Table(records.sparkSession, output, bucket_by="review_uri")
    facts_table = output_table.beside("facts", bucket_by="found_by")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts_table.append(_index_facts_by_uri(batch_df), batch_id)
        facts_by_role = _split_by_role(batch_df)
        if batch_id > 0:
            facts_by_role = _find_affected_facts(facts_table, facts_by_role)
        joined_df = join_roles(facts_by_role).select(
            "review_uri",
            "url",
            col("datePublished").alias("date_published"),
            "album_uri",
            col("releaseDatePublished").alias("release_year"),
            col("ratingValue").alias("rating_value"),
            col("albumName").alias("album_name"),
            col("artistName").alias("artist_name"),
        )
        output_table.append_missing(stage(joined_df.distinct()), batch_id)

    new_facts = deduplicate_stream(_build_role_facts(records, criteria)).drop(
        "n_copies"
    )
    return start_foreach_batch(new_facts, output, write_batch, interval)


def _extract_expected_links(records: DataFrame) -> DataFrame:
    links = (struct(lit(field), col(field).alias("uri")) for field in _EXPECTED_LINKS)
    expected_links = records.select("uri", "exported_at", inline(array(*links)))
    return expected_links.toDF(*_ALERT_COLUMNS).dropna().distinct()


def _daily_export_bounds(records: DataFrame) -> DataFrame:
    """Return the first and last export timestamps per URI and UTC day."""
    by_uri_and_day = records.groupBy(
        col("uri").alias("target_uri"), utc_day(col("exported_at")).alias("day")
    )
    return by_uri_and_day.agg(
        F.min("exported_at").alias("first"), F.max("exported_at").alias("last")
    )


def _explode_adjacent_days(expected_links: DataFrame) -> DataFrame:
    export_day = utc_day(col("exported_at"))
    return expected_links.withColumn(
        "day", explode(array(export_day - 1, export_day, export_day + 1))
    )


def _find_resolved_links(
    expected_links: DataFrame, export_bounds: DataFrame
) -> DataFrame:
    """Return the expected links whose target was exported within 24 hours of the review.

    The 48-hour window starts during the previous day and ends during the next. If any export on one
    of these three days is in the window, so is that day's first or last, so daily bounds suffice.
    """

    def is_within_window(bound_column: str) -> Column:
        return (
            F.abs(unix_micros(bound_column) - unix_micros("exported_at"))
            <= MILLIS_PER_DAY * 1000
        )

    matches = skew_join(
        _explode_adjacent_days(expected_links), export_bounds, ["target_uri", "day"]
    )
    return (
        matches.filter(is_within_window("first") | is_within_window("last"))
        .select(*_ALERT_COLUMNS)
        .distinct()
    )


def start_incomplete_reviews(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain alerts at `output` for links to a rating or release not exported within a day.

    An alert is raised as soon as its review arrives, and cleared if a matching export arrives later.
    """
    alerts_table = Table(records.sparkSession, output, bucket_by="target_uri")
    bounds_table = alerts_table.beside("sightings", bucket_by="day")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_bounds = stage(_daily_export_bounds(batch_df))
        links = _extract_expected_links(batch_df)
        bounds_table.append(new_bounds, batch_id)
        candidate_bounds = bounds_table.read(near=_explode_adjacent_days(links))
        new_alerts = replaced = stage(
            null_safe_anti_join(
                links, _find_resolved_links(links, candidate_bounds), _ALERT_COLUMNS
            )
        )
        if alerts_table.exists():
            replaced = new_alerts.unionByName(
                stage(
                    _find_resolved_links(alerts_table.read(near=new_bounds), new_bounds)
                )
            )
        alerts_table.upsert(new_alerts, _ALERT_COLUMNS, batch_id, replaced)

    projected_df = records.select("uri", "exported_at", *_EXPECTED_LINKS)
    return start_foreach_batch(projected_df, output, write_batch, interval)


def stream_top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit highly rated recent releases as soon as all five of their records have arrived."""
    output = scratch_path(spark, "top-reviews")
    records = read_table_stream(spark, data_dir, "entity_records")
    start_top_reviews(records, output).awaitTermination()
    return Table(spark, output).read()


def stream_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each review whose rating or release was not exported within a day."""
    output = scratch_path(spark, "alerts")
    records = read_table_stream(spark, data_dir, "entity_records")
    start_incomplete_reviews(records, output).awaitTermination()
    return Table(spark, output).read()
