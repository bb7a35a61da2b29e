"""Migrate export files from the legacy `v=0` format to the current format.

Legacy lines use bare URIs instead of link objects and rate on a ten-point scale. Other tokens
are copied verbatim, so fields unknown to the library are preserved.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    greatest,
    json_object_keys,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    rpad,
    struct,
    when,
)

from linernotes.functions.lists import evaluate_once
from linernotes.model import FIELDS, Shape
from linernotes.sources import jsonld
from linernotes.sources.crawl_archive import BAD_LINES, MIGRATED_FILES, CrawlArchive
from linernotes.sources.scratch import scratch_path
from linernotes.sources.strict_json import is_json_object
from linernotes.sources.tables import table_path

OLD_EXPORT_FILES = "v=0/*/data.jsonlines"

# Matches an object key with its colon, a string, a bracket or comma, or any other value.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[\[\]{},]|[^\s\[\]{},"]+'
_JSON_NUMBER_PATTERN = r"(-?)([0-9]+)\.?([0-9]*)(?:[eE](.*))?"


def to_hundredths(number: Column) -> Column:
    """Multiply a JSON number by 100, truncating toward zero. Operates on the text to stay exact."""
    sign, int_part, frac_part, exponent = (
        regexp_extract(number, _JSON_NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = concat(int_part, frac_part)
    decimal_pos = length(int_part) + 2 + coalesce(exponent.try_cast("double"), lit(0))
    # Cap the padding at 20 zeros, enough to put any nonzero value out of range for a rating.
    n_digits = greatest(lit(0), least(decimal_pos, length(digits) + 20)).cast("int")
    scaled_digits = ltrim(rpad(digits, n_digits, "0"), lit("0"))
    return when(scaled_digits == "", "0").otherwise(concat(sign, scaled_digits))


def upgrade_line(line: Column) -> Column:
    """Migrate the links, rating and context of `line`, which must be one complete JSON object."""

    def make_state(text: Column, nesting: Column, key: Column) -> Column:
        return struct(text.alias("text"), nesting.alias("nesting"), key.alias("member"))

    def process_token(acc: Column, token: Column) -> Column:
        nesting = acc["nesting"]
        is_top_level = acc["nesting"] == "{"
        is_key = is_top_level & token.endswith(":")
        parsed_key = get(json_object_keys(concat(lit("{"), token, lit("0}"))), 0)
        current_key = when(is_key, parsed_key).otherwise(acc["member"])

        def has_shape(shape: Shape) -> Column:
            return current_key.isin(
                [field.json_name for field in FIELDS if field.shape is shape]
            )

        expects_link = is_top_level & has_shape(Shape.LINK) | (
            nesting == "{["
        ) & has_shape(Shape.LINKS)
        output_token = (
            when(
                nesting == "",
                '{"@context":' + json.dumps(jsonld.CONTEXT, separators=",:"),
            )
            .when(is_top_level & (token == "}"), token)
            .when(is_top_level & (token == ",") | (current_key == "@context"), "")
            .when(is_key, concat(lit(","), token))
            .when(
                expects_link & token.startswith('"'),
                concat(lit('{"@id":'), token, lit("}")),
            )
            .when(
                is_top_level & (current_key == "ratingValue") & token.rlike("^[-0-9]"),
                to_hundredths(token),
            )
            .otherwise(token)
        )
        next_nesting = (
            when(token.isin("{", "["), concat(nesting, token))
            .when(token.isin("}", "]"), left(nesting, length(nesting) - 1))
            .otherwise(nesting)
        )
        return make_state(concat(acc["text"], output_token), next_nesting, current_key)

    tokens = regexp_extract_all(line, lit(_JSON_TOKEN_PATTERN), 0)
    return aggregate(tokens, make_state(lit(""), lit(""), lit("")), process_token)[
        "text"
    ]


def upgrade_lines(lines: DataFrame) -> DataFrame:
    """Upgrade and validate lines, adding a `verdict`. Only `LOADED` rows get a new `line_text`."""
    old_text = col("line_text")
    new_text = when(is_json_object(old_text), upgrade_line(old_text)).otherwise(
        old_text
    )
    upgraded = lines.withColumn("new_text", evaluate_once(new_text)).withColumn(
        "old_text", old_text
    )
    parsed = jsonld.parse_lines(upgraded.withColumn("line_text", col("new_text")))
    output_text = when(col("verdict") == jsonld.LOADED, col("new_text")).otherwise(
        col("old_text")
    )
    return parsed.withColumn("line_text", output_text).select(*lines.columns, "verdict")


def migrate_exports(spark: SparkSession, source: str, output: str) -> CrawlArchive:
    """Migrate legacy exports at `source` to `<output>/v=1/<export name>/`, skipping migrated files.

    Lines that fail validation after the upgrade are written unchanged to the archive's `BAD_LINES`.
    """
    archive = CrawlArchive(spark, output)

    def upgrade_new_files(lines: DataFrame) -> DataFrame:
        return upgrade_lines(archive.unlisted(lines, MIGRATED_FILES, "file_path"))

    lines = jsonld.stage_lines(spark, source, OLD_EXPORT_FILES, upgrade_new_files)
    valid_lines = (
        lines.filter(col("verdict") == jsonld.LOADED)
        .repartitionByRange("file_path", "line_no")
        .withColumn("export_name", jsonld.export_name(col("file_path")))
    )
    tables = {
        MIGRATED_FILES: lines.select("file_path").distinct(),
        BAD_LINES: jsonld.get_bad_lines(lines),
    }
    archive.add(valid_lines, tables, order=["file_path", "line_no"])
    return archive


def legacy_export_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy export files to the current format and read the output back."""
    source = table_path(data_dir, "entity_lines")
    archive = migrate_exports(spark, source, scratch_path(spark, "migrated"))
    return archive.read_exports().withColumnRenamed("export_name", "run_name")
