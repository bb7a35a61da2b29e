"""Expressions over the columns of a record (see `linernotes.model`)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from linernotes.functions.lists import as_set
from linernotes.model import FIELD_NAMES, FIELDS, KINDS, OTHER_KIND, Field, Shape


def kind_of(type_names: Column | str = "type_names") -> Column:
    """Return the most specific known class among a record's type names."""
    matches = (when(array_contains(type_names, kind.name), kind.name) for kind in KINDS)
    return coalesce(*matches, lit(OTHER_KIND))


def type_names_of(kind_name: Column) -> Column:
    """Return the sorted type names of a kind and all its ancestors."""
    return coalesce(
        *(when(kind_name == kind.name, lit(kind.type_names)) for kind in KINDS)
    )


def content() -> list[Column]:
    """Return the columns that determine record equality; type names are compared as a set."""
    return [
        col("uri"),
        as_set("type_names").alias("type_names"),
        *map(col, FIELD_NAMES),
    ]


def fields_digest() -> Column:
    """Hash the thirteen fields to 128 bits, to compare records without shuffling their content."""
    # Spark's hashes skip nulls, so tag each value with its field name and serialize arrays to JSON.
    hash_inputs = []
    for field in FIELDS:
        value = to_json(field.name) if field.shape is Shape.LINKS else col(field.name)
        hash_inputs += [lit(field.name), value]
    return struct(xxhash64(*hash_inputs), xxhash64(*reversed(hash_inputs)))


def values_of(field: Field) -> Column:
    """Return a single- or multi-valued field as an array of strings."""
    value = col(field.name)
    return value if field.shape is Shape.LINKS else array(value.cast("string"))


def to_link(uri: Column) -> Column:
    """Wrap a URI as a JSON-LD link, `{"@id": uri}`."""
    return when(uri.isNotNull(), struct(uri.alias("@id")))


def wrap_links(field: Field, value: Column) -> Column:
    """Convert a field's value to its JSON-LD representation."""
    if field.shape is Shape.LINKS:
        return transform(value, to_link)
    return to_link(value) if field.shape is Shape.LINK else value


def unwrap_links(field: Field, value: Column) -> Column:
    """Extract a field's value from its JSON-LD representation; the inverse of `wrap_links`."""
    return value["@id"] if field.shape in (Shape.LINK, Shape.LINKS) else value
