"""Line numbering for text files, independent of how Spark splits them across tasks."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from linernotes.sources.scratch import stage


def with_line_locations(text_df: DataFrame) -> DataFrame:
    """Select `(file_path, line_text)` from a text scan, plus the columns `number_lines` needs."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("line_text"),
    )


def number_lines(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame], file: str
) -> DataFrame:
    """Parse and stage each row from `with_line_locations`, adding a 0-based `line_no` per `file`.

    Row IDs are consecutive within a file split, so a line number is the row ID minus the split's
    first row ID, plus the line count of the preceding splits. Only one row per split is sorted.
    """
    parsed_df = stage(parse(lines))
    split_stats = parsed_df.groupBy(file, "_split").agg(
        F.min("_row").alias("first_row"), count("*").alias("n_lines")
    )
    cumulative_lines = F.sum("n_lines").over(Window.partitionBy(file).orderBy("_split"))
    offset = cumulative_lines - col("n_lines") - col("first_row")
    # A left join with one row per key lets the optimizer drop the join when `line_no` is unused.
    join_keys = [file, "_split"]
    offsets = (
        split_stats.withColumn("shift", offset)
        .groupBy(join_keys)
        .agg(F.max("shift").alias("_shift"))
    )
    return (
        parsed_df.join(offsets, join_keys, "left")
        .withColumn("line_no", col("_row") + col("_shift"))
        .drop("_split", "_row", "_shift")
    )


def path_matches(path: Column, pattern: str) -> Column:
    """Return whether a relative path matches `pattern`, where `*` matches anything but a slash."""
    return path.rlike("^" + "[^/]*".join(map(re.escape, pattern.split("*"))) + r"\z")
