"""Read raw feed responses and parse the valid ones into typed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from linernotes.schemas import FEED_DOCUMENT
from linernotes.sources.scratch import stage
from linernotes.sources.store import quarantine_table
from linernotes.sources.strict_json import MALFORMED, parse_objects
from linernotes.sources.tables import is_table, scan_table

GOOD = "good"


def read_responses(spark: SparkSession, location: str) -> DataFrame:
    """Read responses from a `feed_responses` table, or one response per non-empty file.

    Files are named `<crawl_id>/<page_no>.json`, with an optional suffix as in `3-retry.json`. Other
    files get a null `crawl_id` and `page_no`. A file gets a new `response_id` if its content changes.
    """
    if is_table(location):
        return scan_table(spark, location, "feed_responses")
    path = col("_metadata.file_path")
    path_pattern = r"/([0-9]+)/([0-9]{1,9})(?![0-9])[^/]*\.json\z"
    return spark.read.text(location, wholetext=True, recursiveFileLookup=True).select(
        xxhash64(substring_index(path, "/", -2), "value").alias("response_id"),
        regexp_extract(path, path_pattern, 1).try_cast("bigint").alias("crawl_id"),
        regexp_extract(path, path_pattern, 2).try_cast("int").alias("page_no"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        path.alias("page_url"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and add a `verdict`. In valid rows, `next_url` and `results` replace `body`."""
    parsed = parse_objects(
        responses,
        "body",
        FEED_DOCUMENT,
        numbers_as_text=("id", "year"),
        unchecked=("next",),
    )
    verdict = (
        when(col("crawl_id").isNull(), "bad_file_name")
        .when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(col("json_problem") == MALFORMED, "malformed")
        .when(col("document.results").isNull(), "no_results")
        .otherwise(GOOD)
    )
    is_valid = col("verdict") == GOOD
    return parsed.withColumn("verdict", verdict).select(
        *responses.drop("body").columns,
        "verdict",
        when(~is_valid, col("body")).alias("body"),
        when(is_valid, col("document.next")).alias("next_url"),
        when(is_valid, col("document.results")).alias("results"),
    )


def get_valid_pages(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed responses in the `feed_pages` schema."""
    valid = parsed.filter(col("verdict") == GOOD).drop("http_status", "verdict", "body")
    return valid.withColumnRenamed("response_id", "page_id")


def get_bad_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns and `verdict`."""
    return parsed.filter(col("verdict") != GOOD).drop("next_url", "results")


def load_pages(spark: SparkSession, location: str, output_dir: str) -> DataFrame:
    """Load a `feed_pages` table or raw files, quarantining invalid responses for `output_dir`."""
    if is_table(location):
        return scan_table(spark, location, "feed_pages")
    parsed = stage(parse_responses(read_responses(spark, location)))
    quarantine_table(spark, output_dir, "responses").append_missing(
        get_bad_responses(parsed)
    )
    return get_valid_pages(parsed)
