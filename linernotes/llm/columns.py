"""Column expressions and small table helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_hash() -> Column:
    """Return a `text_hash` column that distinguishes different texts with the same id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def document_key() -> Column:
    """Return a non-null `document` key that distinguishes different texts with the same id."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash()).alias(
        "document"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from each leftmost, non-overlapping regex match."""
    return regexp_extract_all(text, lit(pattern), group)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), func)[0]


def nested_literal(value: Sequence, data_type: str) -> Column:
    """Build a literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Embed a config table in the query plan, so reading it does not start a Python worker."""
    rows_array = nested_literal(rows, f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
