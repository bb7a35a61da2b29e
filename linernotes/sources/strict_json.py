"""Strict parsing of JSON objects from a text column.

`from_json` alone is too permissive for auditable data: it ignores content after the first value,
and coerces any number, array or object into a string field. The text is therefore parsed inside an
envelope with an end sentinel that only stays in position if the object is well formed. If a string
field then looks like another JSON type, a second parse into variants checks whether it was quoted.
"""

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from linernotes.functions.lists import evaluate_once

MALFORMED = "malformed"
MISTYPED = "mistyped"

# The sentinel name is random so that input text cannot spoof it.
_END_SENTINEL = f"end_{uuid4().hex}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches an array, object, boolean or number that has been coerced into a string field.
_NON_STRING_JSON_PATTERN = (
    r'^(?:[\[{]|(?:true|false|"-?Infinity"|-?[0-9][-+.0-9eE]*)\z)'
)


def _parse_with_envelope(text: Column, fields: list[StructField]) -> Column:
    value_schema = StructType([*fields, StructField(_END_SENTINEL, StringType())])
    envelope_schema = (
        StructType().add("values", ArrayType(value_schema)).add("error", StringType())
    )
    wrapped = concat(lit('{"values":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    return from_json(wrapped, envelope_schema, _OPTIONS)


def _is_intact(envelope: Column) -> Column:
    values = envelope["values"]
    return (
        envelope["error"].isNull()
        & (size(values) == 2)
        & get(values, 0).isNotNull()
        & get(values, 1)[_END_SENTINEL].isNotNull()
    )


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one well-formed JSON object. The result is never null."""
    return forall(array(_parse_with_envelope(text, [])), _is_intact)


def _with_variant_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_strings(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_strings(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _all_strings_match_sql(
    expr: str,
    data_type: DataType,
    predicate: Callable[[str, str], str],
    field_name: str = "",
) -> str:
    """Build SQL that checks `predicate(string, field_name)` for every non-null string in `expr`."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _all_strings_match_sql(
                f"{expr}.`{field.name}`", field.dataType, predicate, field.name
            )
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_check = _all_strings_match_sql(
            "member", data_type.elementType, predicate, field_name
        )
        return f"({expr} IS NULL OR forall({expr}, member -> {element_check}))"
    is_string = isinstance(data_type, StringType)
    return f"({expr} IS NULL OR {predicate(expr, field_name)})" if is_string else "true"


def parse_objects(
    df: DataFrame,
    text_column: str,
    schema: StructType,
    *,
    numbers_as_text: Collection[str] = (),
    unchecked: Collection[str] = (),
) -> DataFrame:
    """Parse `text_column` with `schema`, adding a `document` struct and a `json_problem` column.

    `json_problem` is null, `MALFORMED` (not exactly one well-formed JSON object) or `MISTYPED` (a
    schema field has a non-null value of the wrong type). When it is set, `document` is null. Fields
    outside the schema are ignored. String fields listed in `numbers_as_text` also accept JSON
    numbers, and those listed in `unchecked` accept any type.
    """

    def is_unambiguous_string(expr: str, _: str) -> str:
        return f"{expr} NOT RLIKE r'{_NON_STRING_JSON_PATTERN}'"

    def has_allowed_type(variant: str, name: str) -> str:
        allowed = "VOID|STRING" + (
            "|BIGINT|DECIMAL|DOUBLE" if name in numbers_as_text else ""
        )
        return (
            "true"
            if name in unchecked
            else f"schema_of_variant({variant}) RLIKE '^({allowed})'"
        )

    text = col(text_column)
    is_well_formed = _is_intact(col("_envelope"))
    is_ambiguous = is_well_formed & ~F.expr(
        _all_strings_match_sql("document", schema, is_unambiguous_string)
    )
    variants = when(
        is_ambiguous, _parse_with_envelope(text, _with_variant_strings(schema).fields)
    )
    well_typed = F.expr(
        _all_strings_match_sql("get(_variants.values, 0)", schema, has_allowed_type)
    )
    passes_type_check = col("_variants").isNull() | (
        _is_intact(col("_variants")) & well_typed
    )
    json_problem = (
        when(is_well_formed & passes_type_check, lit(None))
        .when(is_json_object(text), MISTYPED)
        .otherwise(MALFORMED)
    )
    document = when(
        col("json_problem").isNull(), col("document").dropFields(_END_SENTINEL)
    )
    return (
        df.withColumn(
            "_envelope", evaluate_once(_parse_with_envelope(text, schema.fields))
        )
        .withColumn("document", get("_envelope.values", 0))
        .withColumn("_variants", variants)
        .withColumn("json_problem", evaluate_once(json_problem))
        .select(*df.columns, "json_problem", document.alias("document"))
    )


def extract_member_types(df: DataFrame, text_column: str) -> DataFrame:
    """Replace `text_column` with `members`, an array of its top-level `(field, json_type)` pairs.

    Rows that are not a well-formed JSON object are dropped. Duplicate keys use the last value.
    """
    # Blank out all string values so that each value's JSON type can be inferred from its raw text.
    string_end = r'(?:[^"\\]++|\\.)*+"'
    blanked_json = regexp_replace(
        text_column, rf'("{string_end}\s*:)|("){string_end}', "$1$2$2"
    )

    def infer_member_type(name: Column) -> Column:
        raw = element_at("_values", array_position("_names", name).cast("int"))
        json_type = (
            when(raw.isNull(), "null")
            .when(raw == "", "string")
            .when(raw.startswith("{"), "object")
            .when(raw.startswith("["), "array")
            .when(raw.isin("true", "false"), "boolean")
            .when(raw.rlike(r"^-?[0-9]+\z"), "integer")
            .otherwise("number")
        )
        return struct(name.alias("field"), json_type.alias("json_type"))

    return (
        df.withColumn("_is_object", evaluate_once(is_json_object(col(text_column))))
        .filter("_is_object")
        .withColumn("_object", from_json(blanked_json, "map<string,string>"))
        .withColumn("_names", reverse(map_keys("_object")))
        .withColumn("_values", reverse(map_values("_object")))
        .withColumn("members", transform(array_distinct("_names"), infer_member_type))
        .select(*df.drop(text_column).columns, "members")
    )
