"""Load, compact, publish and update the entity store."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)

from linernotes.functions.lists import or_empty
from linernotes.functions.records import content, kind_of, unwrap_links, wrap_links
from linernotes.functions.times import day_start_millis, leading_day
from linernotes.model import DEFAULT_SITE, FIELD_NAMES, FIELDS, RECORD_COLUMNS, Site
from linernotes.operators import entities, feed
from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import get_latest_rows
from linernotes.plans.top_reviews import register_sql
from linernotes.sources import jsonld
from linernotes.sources.scratch import scratch_path, stage
from linernotes.sources.store import Table, quarantine_table
from linernotes.sources.tables import read_table, scan_table, table_path

LOAD_DATE = date(2018, 2, 1)


def _make_incremental_parser(table: Table) -> Callable[[DataFrame], DataFrame]:
    """Return a parser that skips lines already in `table`. Raw files are skipped as whole files."""

    def parse(lines: DataFrame) -> DataFrame:
        if table.exists():
            join_keys = [
                column for column in ("file_path", "line_no") if column in lines.columns
            ]
            lines = skew_join(
                lines, table.read().select(join_keys).distinct(), join_keys, "left_anti"
            )
        return jsonld.parse_lines(lines)

    return parse


def load_export_files(
    spark: SparkSession, source: str, output: str, pattern: str = jsonld.EXPORT_FILES
) -> Table:
    """Incrementally load new records from the export files into the table at `output`.

    Bad lines are quarantined and blank lines recorded before the append, so every line of a loaded
    file is accounted for.
    """
    table = Table(spark, output)
    lines = jsonld.stage_lines(spark, source, pattern, _make_incremental_parser(table))
    skipped_lines = jsonld.get_bad_lines(lines)
    is_blank = col("verdict") == "blank"
    quarantine_table(spark, output, "lines").append_missing(
        skipped_lines.filter(~is_blank)
    )
    table.beside("blank_lines").append_missing(skipped_lines.filter(is_blank))
    loaded_lines = lines.filter(col("verdict") == jsonld.LOADED)
    table.append(loaded_lines.select("file_path", "line_no", *RECORD_COLUMNS))
    return table


def audit_loaded_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return every line that `load_export_files` has processed for `output`, with its `verdict`."""
    table = Table(spark, output)
    skipped_lines = (
        quarantine_table(spark, output, "lines")
        .read()
        .union(table.beside("blank_lines").read())
    )
    loaded_lines = table.read().withColumn("verdict", lit(jsonld.LOADED))
    return loaded_lines.unionByName(skipped_lines, allowMissingColumns=True)


def store_export_files(
    spark: SparkSession, source: str, location: str, load_date: date
) -> Table:
    """Load new export files into `entity_records` at `location`, and register it as `objects`.

    Each file is one run, whose ID is a hash of the file's path from `v=1` onwards. The export date
    is parsed from the start of the export name, falling back to `load_date`.
    """
    store = Table(spark, location)
    lines = jsonld.stage_lines(
        spark, source, jsonld.EXPORT_FILES, _make_incremental_parser(store)
    )
    quarantine_table(spark, location, "lines").append_missing(
        jsonld.get_bad_lines(lines)
    )
    export_name = jsonld.export_name(col("file_path"))
    export_date = coalesce(leading_day(export_name), lit(load_date))
    store.append(
        lines.filter(col("verdict") == jsonld.LOADED).select(
            "uri",
            xxhash64(export_name, substring_index("file_path", "/", -1)).alias(
                "run_id"
            ),
            "line_no",
            timestamp_millis(day_start_millis(export_date)).alias("exported_at"),
            or_empty("type_names").alias("type_names"),
            *(wrap_links(field, col(field.name)).alias(field.name) for field in FIELDS),
            "file_path",
        )
    )
    register_sql(scan_table(spark, location, "entity_records"))
    return store


def compact_records(records: DataFrame, output: str) -> Table:
    """Overwrite the table at `output` with the deduplicated records and their `n_copies` counts."""
    table = Table(records.sparkSession, output)
    table.replace(records.groupBy(content()).agg(count("*").alias("n_copies")))
    return table


def publish_current(records: DataFrame, output: str) -> Table:
    """Overwrite the table at `output` with each entity's current record, partitioned by kind."""
    table = Table(records.sparkSession, output, partition_by="kind")
    snapshot = entities.current_records(records).select(
        "uri", "kind", "exported_at", *FIELD_NAMES
    )
    table.replace(snapshot)
    return table


def open_store(records: DataFrame, location: str) -> Table:
    """Open the store at `location`, initializing it from a snapshot of `records` if missing."""
    store = Table(records.sparkSession, location)
    if store.exists():
        return store
    snapshot = entities.current_records(records, ["type_names", *FIELD_NAMES])
    store.replace(
        snapshot.select(*RECORD_COLUMNS, col("exported_at").alias("as_of")), commit=0
    )
    return store


def merge_pages(store: Table, pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Upsert entities from feed pages that are new or strictly newer than the stored version.

    Returns the `action` taken for each incoming `uri`: `inserted`, `replaced` or `stale`.
    """
    results = feed.explode_results(pages)
    quarantine = quarantine_table(pages.sparkSession, store.location, "entries")
    quarantine.append_missing(feed.get_rejected_entries(results))

    order_cols = [*feed.DEDUP_ORDER, "entry_pos", "record_pos"]
    feed_records = feed.entity_records(results, site).select(
        *RECORD_COLUMNS, *order_cols
    )
    action = (
        when(col("as_of").isNull(), "inserted")
        .when(col("fetched_at") > col("as_of"), "replaced")
        .otherwise("stale")
    )
    incoming = stage(
        get_latest_rows(feed_records, ["uri"], order_cols)
        .join(store.read().select("uri", "as_of"), "uri", "left")
        .select(
            *RECORD_COLUMNS, col("fetched_at").alias("as_of"), action.alias("action")
        )
    )
    upserts = incoming.filter(col("action") != "stale").drop("action")
    store.upsert(upserts, key=["uri"], replaced=upserts)
    return incoming.select("uri", "action")


def entity_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into a typed table and report the load status of every line."""
    output = scratch_path(spark, "lines")
    load_export_files(spark, table_path(data_dir, "entity_lines"), output)
    lines = audit_loaded_lines(spark, output)
    kind = when(col("verdict") == jsonld.LOADED, kind_of())
    return lines.select(
        "file_path", "line_no", "verdict", "uri", kind.alias("kind"), "name"
    )


def export_files_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity store from the export files and read all records back with run metadata."""
    source = table_path(data_dir, "entity_lines")
    location = scratch_path(spark, "records")
    stored = store_export_files(spark, source, location, LOAD_DATE).read()
    fields = (
        unwrap_links(field, col(field.name)).alias(field.name) for field in FIELDS
    )
    metadata_cols = ("file_path", "line_no", "run_id", "exported_at")
    return stored.select(*metadata_cols, "uri", "type_names", *fields)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across overlapping export runs."""
    records = read_table(spark, data_dir, "entity_records")
    return compact_records(records, scratch_path(spark, "distinct")).read()


def current_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest record for each entity, partitioned by kind."""
    records = read_table(spark, data_dir, "entity_records")
    return publish_current(records, scratch_path(spark, "current")).read()


def entity_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed feed pages into the entity store and report the action for each entity."""
    store = open_store(
        read_table(spark, data_dir, "entity_records"), scratch_path(spark, "store")
    )
    actions = merge_pages(store, read_table(spark, data_dir, "feed_pages"))
    output_cols = (
        "uri",
        kind_of().alias("kind"),
        "as_of",
        "name",
        "date_published",
        "rating_value",
    )
    return (
        store.read()
        .select(*output_cols)
        .join(actions, "uri", "left")
        .fillna({"action": "untouched"})
    )
