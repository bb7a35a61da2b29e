"""Tests for reading and writing JSON, JSON-LD, Turtle and raw files. All invalid input is synthetic."""

import json
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from linernotes.model import RECORD_COLUMNS
from linernotes.schemas import ENTITY_DOCUMENT, FEED_DOCUMENT, TABLES
from linernotes.sources import jsonld
from linernotes.sources.feed import parse_responses
from linernotes.sources.strict_json import extract_member_types, parse_objects
from linernotes.sources.tables import read_table
from linernotes.sources.turtle import read_turtle, write_turtle
from tests.support import (
    assert_same_table,
    make_feed_result,
    collect_dicts,
    collect_sorted_values,
)

IRI = r'<(?:[^\x00-\x20<>"{}|^`\\]|\\u[0-9A-F]{4})*>'
STRING = r'"(?:[^"\\\n\r]|\\[tbnrf"\\]|\\u[0-9A-F]{4})*"'
STATEMENT = re.compile(rf"{IRI} {IRI} (?:{IRI}|{STRING}(?:\^\^{IRI})?) \.")


def make_text_df(spark, values, column="text"):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def read_output_lines(output_dir):
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part in part_files
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def test_parser_accepts_only_a_single_complete_object_matching_schema(spark):
    valid = [
        "{}",
        ' {"uri": null,\n "other": [{"a": 1, "a": 2}]} ',
        '{"name": 1, "name": "last"}',
    ]
    mistyped = [
        '{"name": 1}',
        '{"type": ["Review", true]}',
        '{"ratingValue": 700.0}',
        '{"ratingValue": 7e2}',
        '{"ratingValue": "700"}',
        '{"ratingValue": 99999999999999999999}',
        '{"releaseOf": "bare"}',
        '{"author": [{"@id": ["x"]}]}',
    ]
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]}",
        "{},{}]}",
        '{"uri":"x"},{"__end_of_text__":""}]} junk',
        "{'uri': 'a'}",
        '{"uri": "a",}',
        '{"other": NaN}',
        '{"other": "raw\ttab"}',
        '{"name": 1, "uri": "cut',
    ]
    expected = dict.fromkeys(valid) | dict.fromkeys(mistyped, "mistyped")
    expected |= dict.fromkeys(malformed, "malformed")
    parsed = collect_dicts(
        parse_objects(make_text_df(spark, expected), "text", ENTITY_DOCUMENT)
    )
    assert {row["text"]: row["json_problem"] for row in parsed} == expected
    assert [row["document"]["name"] for row in parsed if row["document"]] == [
        None,
        None,
        "last",
    ]


def test_string_fields_accept_json_literals_only_when_quoted(spark):
    values = ["1989", "-0.5e+3", "1e999", "true", "false", "[1]", "{}"]
    templates = ['{"name": %s}', '{"type": [null, %s]}', '{"author": [{"@id": %s}]}']
    expected = {
        template % value: "mistyped" for template in templates for value in values
    }
    expected |= {
        template % json.dumps(value): None for template in templates for value in values
    }
    parsed = collect_dicts(
        parse_objects(make_text_df(spark, expected), "text", ENTITY_DOCUMENT)
    )
    assert {row["text"]: row["json_problem"] for row in parsed} == expected
    assert [row["document"]["name"] for row in parsed if row["document"]][
        : len(values)
    ] == values


def reference_json_problem(text, schema, numbers_as_text):
    def matches_type(value, data_type, field_name):
        if isinstance(data_type, StructType) and isinstance(value, dict):
            return all(
                matches_type(value.get(f.name), f.dataType, f.name) for f in data_type
            )
        if isinstance(data_type, ArrayType) and isinstance(value, list):
            return all(
                matches_type(item, data_type.elementType, field_name) for item in value
            )
        if isinstance(data_type, StringType) and type(value) in (str, int, float):
            return type(value) is str or field_name in numbers_as_text
        return value is None or isinstance(data_type, LongType) and type(value) is int

    try:
        document = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    return None if matches_type(document, schema, "") else "mistyped"


@pytest.mark.parametrize(
    "schema, document, numbers_as_text",
    [
        (
            ENTITY_DOCUMENT,
            {
                "uri": "a",
                "type": ["1"],
                "author": [{"@id": "b"}],
                "ratingValue": 70,
                "x": [{}],
            },
            (),
        ),
        (
            FEED_DOCUMENT,
            {"results": [make_feed_result("7")], "next": None},
            ("id", "year"),
        ),
    ],
)
def test_fuzzed_json_validation_matches_python_reference(
    spark, schema, document, numbers_as_text
):
    rng = random.Random(6)
    tokens = re.findall(r'"[^"]*"|\w+|\S', json.dumps(document))
    replacements = [*'{}[],:"\\ ', *'null true 1.5 -3 07 "" [] {} [[1]] [{}]'.split()]

    def mutate_json():
        start = rng.randrange(len(tokens) + 1)
        end = start + rng.choice([0, 1, 1, 1, rng.randrange(len(tokens))])
        return " ".join([*tokens[:start], rng.choice(replacements), *tokens[end:]])

    expected = {
        text: reference_json_problem(text, schema, numbers_as_text)
        for text in (mutate_json() for _ in range(20_000))
    }
    parsed_df = parse_objects(
        make_text_df(spark, expected), "text", schema, numbers_as_text=numbers_as_text
    )
    assert set(expected.values()) == {None, "malformed", "mistyped"}
    assert {
        row["text"]: row["json_problem"] for row in collect_dicts(parsed_df)
    } == expected


def test_feed_parser_coerces_only_numeric_ids_and_years(spark):
    tombstone_json = '{"albums": [{"labels_and_years": [{"year": 2016}]}]}'
    expected = {
        f'{{"results": [{{"id": 7, "tombstone": {tombstone_json}}}, null]}}': "good",
        '{"results": [], "next": 5}': "good",
        '{"results": [{"url": 7}]}': "no_results",
        '{"results": [{"id": {}}]}': "no_results",
        '{"results": [{"timestamp": "1"}]}': "no_results",
        '{"results": [{"authors": {}}]}': "no_results",
        '{"results": [[]]}': "no_results",
        '{"Results": []}': "no_results",
    }
    responses_df = make_text_df(spark, expected, "body").withColumns(
        {"crawl_id": lit(1), "http_status": lit(200), "text": col("body")}
    )
    parsed = collect_dicts(parse_responses(responses_df))
    assert {row["text"]: row["verdict"] for row in parsed} == expected
    result = parsed[0]["results"][0]
    assert result["id"] == "7"
    assert result["tombstone"]["albums"][0]["labels_and_years"][0]["year"] == "2016"


def test_member_types_are_inferred_from_json_syntax(spark):
    line = (
        '{"a": "first", "a": 1.0, "b": 123456789012345678901234567890, "c": "1", "d": 1e2,'
        ' "e": {"x": 1, "x": 2}, "f": [], "g": null, "h": false, "\\"i\\"" : "\\\\", "": "{"}'
    )
    (row,) = collect_dicts(
        extract_member_types(make_text_df(spark, [line, "[1]", line + "x"]), "text")
    )
    assert {member["field"]: member["json_type"] for member in row["members"]} == {
        "a": "number",
        "b": "integer",
        "c": "string",
        "d": "number",
        "e": "object",
        "f": "array",
        "g": "null",
        "h": "boolean",
        '"i"': "string",
        "": "string",
    }


def test_long_strings_are_not_truncated(spark):
    name = '"\\é\n' * 100_000
    lines_df = make_text_df(
        spark, [json.dumps({"uri": "a", "name": name})], "line_text"
    )
    assert collect_sorted_values(jsonld.parse_lines(lines_df), "name") == [name]
    assert (
        len(collect_dicts(extract_member_types(lines_df, "line_text"))[0]["members"])
        == 2
    )


def test_records_round_trip_through_json_ld(spark, awkward_data, tmp_path):
    records_df = read_table(spark, awkward_data, "entity_records").select(
        *RECORD_COLUMNS
    )
    jsonld.write_records(records_df, f"{tmp_path}/lines")

    for document in map(json.loads, read_output_lines(tmp_path / "lines")):
        assert document["@context"] == {
            "@vocab": "http://schema.org/",
            "Resource": "http://www.w3.org/2000/01/rdf-schema#Resource",
            "type": "@type",
            "uri": "@id",
        }
        assert None not in document.values()
    validated_df = jsonld.load_records(spark, f"{tmp_path}/lines", f"{tmp_path}/out")
    assert_same_table(validated_df.toArrow(), records_df.toArrow())
    unvalidated_df = jsonld.read_written_records(spark, f"{tmp_path}/lines")
    assert_same_table(unvalidated_df.toArrow(), records_df.toArrow())


def test_triples_round_trip_through_valid_turtle(spark, tmp_path):
    ascii_chars = "".join(map(chr, range(128)))
    edge_cases = [
        ascii_chars,
        "",
        " . ",
        '"^^<x>',
        "schema:Not",
        "%20+%",
        "\\" + "u0025",
        "é🎶\x85",
    ]
    triples = [
        triple
        for text in edge_cases
        for triple in (
            (f"tag:{text}", "schema:name", text, "literal", "xsd:string"),
            (f"tag:{text}", "schema:author", text, "iri", None),
            ("http://schema.org/s", "rdf:type", f"schema:{text}", "iri", None),
        )
    ]
    triples.append(("tag:r", "schema:ratingValue", "-5", "literal", "xsd:integer"))
    graph_df = spark.createDataFrame(triples, TABLES["graph_triples"])
    write_turtle(graph_df, f"{tmp_path}/graph")

    lines = read_output_lines(tmp_path / "graph")
    assert [line for line in lines if not STATEMENT.fullmatch(line)] == []
    integer_literal = '"-5"^^<http://www.w3.org/2001/XMLSchema#integer>'
    assert f"<tag:r> <http://schema.org/ratingValue> {integer_literal} ." in lines
    assert_same_table(
        read_turtle(spark, f"{tmp_path}/graph").toArrow(), graph_df.toArrow()
    )


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long file": 300, "short": 3, "shorter": 2}
    for name, n_lines in line_counts.items():
        lines = (
            json.dumps({"uri": name, "ratingValue": line_no})
            for line_no in range(n_lines)
        )
        (tmp_path / name).write_text("\n".join(lines))

    actual = collect_sorted_values(
        jsonld.stage_lines(spark, str(tmp_path)), "uri", "line_no", "rating_value"
    )
    assert actual == [
        (name, line_no, line_no)
        for name, n_lines in line_counts.items()
        for line_no in range(n_lines)
    ]
