"""Read and write records as JSON-LD lines: one object per line, each with its own `@context`."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct, to_json, when

from linernotes.functions.records import unwrap_links, wrap_links
from linernotes.model import FIELDS, RECORD_COLUMNS
from linernotes.schemas import ENTITY_DOCUMENT
from linernotes.sources.scratch import stage
from linernotes.sources.store import quarantine_table
from linernotes.sources.strict_json import parse_objects
from linernotes.sources.tables import is_table, scan_table, stream_table
from linernotes.sources.text_files import (
    with_line_locations,
    number_lines,
    path_matches,
)

# Glob for completed exports in the current layout; excludes incomplete and legacy files.
EXPORT_FILES = "v=1/*/data.jsonlines"
LOADED = "loaded"
BAD_LINE_COLUMNS = ("file_path", "line_no", "verdict", "line_text")

# The JSON-LD context, which maps JSON keys to vocabulary terms.
CONTEXT = {
    "@vocab": "http://schema.org/",
    "Resource": "http://www.w3.org/2000/01/rdf-schema#Resource",
    "type": "@type",
    "uri": "@id",
}


def export_name(file_path: Column) -> Column:
    """Extract the export name (the directory under `v=<n>`) from a file path."""
    return regexp_extract(file_path, r"(?s).*v=[0-9]+/([^/]*)/data\.jsonlines", 1)


def document_columns() -> list[Column]:
    """Return the record columns aliased to their JSON names, with links as `{"@id": ...}`."""
    fields = (
        wrap_links(field, col(field.name)).alias(field.json_name) for field in FIELDS
    )
    return [col("uri"), col("type_names").alias("type"), *fields]


def record_columns(document: Column) -> list[Column]:
    """Extract the record columns from a struct with the `document_columns` schema."""
    fields = (
        unwrap_links(field, document[field.json_name]).alias(field.name)
        for field in FIELDS
    )
    return [document["uri"].alias("uri"), document["type"].alias("type_names"), *fields]


def to_jsonld_line() -> Column:
    """Serialize the current record as one line of JSON-LD, omitting null fields."""
    context = struct(
        *(lit(definition).alias(term) for term, definition in CONTEXT.items())
    )
    document = struct(context.alias("@context"), *document_columns())
    return to_json(document, {"ignoreNullFields": "true"}).alias("line_text")


def write_records(records: DataFrame, output_dir: str) -> None:
    """Write records as UTF-8 JSON-LD lines to a new directory."""
    records.select(to_jsonld_line()).write.text(output_dir)


def read_written_records(
    spark: SparkSession, path: str | list[str], *extra_cols: Column
) -> DataFrame:
    """Read records from files written by this library, failing on any malformed line."""
    documents = spark.read.json(path, ENTITY_DOCUMENT, mode="FAILFAST")
    return documents.select(
        *extra_cols, *record_columns(struct(*ENTITY_DOCUMENT.names))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add a `verdict`. In `LOADED` rows, the record columns replace `line_text`."""
    verdict = (
        when(col("line_text").rlike(r"^\s*\z"), "blank")
        .when(col("json_problem").isNotNull(), col("json_problem"))
        .when(col("document.uri").isNull(), "no_uri")
        .otherwise(LOADED)
    )
    is_loaded = col("verdict") == LOADED
    return (
        parse_objects(lines, "line_text", ENTITY_DOCUMENT)
        .withColumn("verdict", verdict)
        .withColumn("line_text", when(~is_loaded, col("line_text")))
        .withColumn("document", when(is_loaded, col("document")))
        .select(*lines.columns, "verdict", *record_columns(col("document")))
    )


def _filter_by_path(lines: DataFrame, pattern: str | None) -> DataFrame:
    return lines.filter(path_matches(col("file_path"), pattern)) if pattern else lines


def stage_lines(
    spark: SparkSession,
    location: str,
    pattern: str | None = None,
    parse: Callable[[DataFrame], DataFrame] = parse_lines,
) -> DataFrame:
    """Parse, number and stage the lines of files matching `pattern` (all files by default).

    `location` is a directory of export files, or an `entity_lines` table with their content.
    """
    if is_table(location):
        return stage(
            parse(_filter_by_path(scan_table(spark, location, "entity_lines"), pattern))
        )
    path = f"{location.rstrip('/')}/{pattern}" if pattern else location
    raw_lines = spark.read.text(path, recursiveFileLookup=True)
    return number_lines(with_line_locations(raw_lines), parse, file="file_path")


def get_bad_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have no valid record, in the quarantine table schema."""
    return lines.filter(col("verdict") != LOADED).select(*BAD_LINE_COLUMNS)


def stream_lines(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = None,
    pattern: str = EXPORT_FILES,
) -> DataFrame:
    """Streaming version of `stage_lines`. `line_no` is null for lines read from raw files."""
    if is_table(location):
        lines = stream_table(spark, location, "entity_lines", files_per_batch)
        return parse_lines(_filter_by_path(lines, pattern))
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    raw_lines = spark.readStream.options(**options).text(
        f"{location.rstrip('/')}/{pattern}"
    )
    return parse_lines(
        raw_lines.select(
            col("_metadata.file_path").alias("file_path"),
            lit(None).cast("bigint").alias("line_no"),
            col("value").alias("line_text"),
        )
    )


def load_records(
    spark: SparkSession,
    location: str,
    output_dir: str,
    pattern: str | None = None,
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Parse lines once, quarantine invalid ones for `output_dir` and return the valid records."""
    unused_cols = [column for column in RECORD_COLUMNS if column not in columns]
    lines = stage_lines(
        spark, location, pattern, lambda raw: parse_lines(raw).drop(*unused_cols)
    )
    quarantine_table(spark, output_dir, "lines").append_missing(get_bad_lines(lines))
    return lines.filter(col("verdict") == LOADED).select(*columns)
