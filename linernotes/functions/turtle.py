"""Serialize triples to Turtle lines and parse them back.

Each line is one triple with fully expanded IRIs (the N-Triples subset of Turtle), so
each part file is a valid standalone document and files can be split at any line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    to_json,
    transform,
    url_decode,
    url_encode,
    when,
)

from linernotes.functions.rdf import RDF_TYPE, XSD_STRING

# Namespace IRI for each vocabulary prefix.
_NAMESPACES = {
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs:": "http://www.w3.org/2000/01/rdf-schema#",
    "schema:": "http://schema.org/",
    "xsd:": "http://www.w3.org/2001/XMLSchema#",
}
_PREFIXES = {namespace: prefix for prefix, namespace in _NAMESPACES.items()}

# Characters that are invalid in an IRI are percent-encoded. An existing percent sign is written as
# a Turtle escape, so parsers see the same IRI but the encoding remains reversible.
_IRI_SPECIAL_CHARS = r'\x00-\x20<>"{}|^`\\%'
_ESCAPED_PERCENT_SIGN = rf"\u{ord('%'):04X}"

# Fast path: nearly all IRIs match this pattern and need no escaping.
_PLAIN_IRI = r"^[\w:/.,#-]*+\z"


def _expand_prefix(name: str) -> str:
    prefix, local_name = name.split(":")
    return _NAMESPACES[f"{prefix}:"] + local_name


def _replace_prefix(name: Column, prefix_map: dict[str, str]) -> Column:
    replacements = (
        when(name.startswith(old), overlay(name, lit(new), 1, len(old)))
        for old, new in prefix_map.items()
    )
    return coalesce(*replacements, name)


def _serialize_iri(iri: Column) -> Column:
    def escape(part: Column) -> Column:
        return (
            when(part == "%", _ESCAPED_PERCENT_SIGN)
            .when(part == " ", "%20")
            .when(part.rlike(f"[{_IRI_SPECIAL_CHARS}]"), url_encode(part))
            .otherwise(part)
        )

    parts = regexp_extract_all(
        iri, lit(f"[^{_IRI_SPECIAL_CHARS}]+|[{_IRI_SPECIAL_CHARS}]"), 0
    )
    escaped = when(iri.rlike(_PLAIN_IRI), iri).otherwise(
        array_join(transform(parts, escape), "")
    )
    return concat(lit("<"), escaped, lit(">"))


def _strip_delimiters(term: Column) -> Column:
    """Remove the first and last character of a term."""
    return substring(term, 2, length(term) - 2)


def _parse_iri(term: Column) -> Column:
    encoded = replace(_strip_delimiters(term), lit(_ESCAPED_PERCENT_SIGN), lit("%25"))
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(term.contains("%") | term.contains("\\"), decoded).otherwise(
        _strip_delimiters(term)
    )


def _serialize_string(text: Column) -> Column:
    # Every escape in a JSON string means the same in a Turtle string.
    return _strip_delimiters(to_json(array(text)))


def _parse_string(quoted: Column) -> Column:
    unescaped = from_json(concat(lit("["), quoted, lit("]")), "array<string>")[0]
    return when(quoted.contains("\\"), unescaped).otherwise(_strip_delimiters(quoted))


def _replace_term_prefixes(
    prefix_map: dict[str, str], is_rdf_type: Column
) -> dict[str, Column]:
    p = col("p")
    o = col("o")
    o_type = col("o_type")
    is_class = is_rdf_type & (col("o_kind") == "iri")
    return {
        "p": _replace_prefix(p, prefix_map),
        "o": when(is_class, _replace_prefix(o, prefix_map)).otherwise(o),
        "o_type": _replace_prefix(o_type, prefix_map),
    }


def expand_prefixes() -> dict[str, Column]:
    """Return expressions, by column name, that expand prefixed vocabulary terms to full IRIs."""
    return _replace_term_prefixes(_NAMESPACES, col("p") == RDF_TYPE)


def compact_iris() -> dict[str, Column]:
    """Return expressions that compact IRIs to prefixed names, reversing `expand_prefixes`."""
    return _replace_term_prefixes(_PREFIXES, col("p") == _expand_prefix(RDF_TYPE))


def serialize_triple() -> Column:
    """Serialize the row's triple as one Turtle line. Apply `expand_prefixes` first."""
    o, o_type = col("o"), col("o_type")
    datatype = when(o_type != _expand_prefix(XSD_STRING), _serialize_iri(o_type))
    literal = concat_ws("^^", _serialize_string(o), datatype)
    object_term = when(col("o_kind") == "iri", _serialize_iri(o)).otherwise(literal)
    return concat_ws(
        " ", _serialize_iri(col("s")), _serialize_iri(col("p")), object_term, lit(".")
    )


def split_terms(line: Column) -> Column:
    """Split a line from `serialize_triple` into an array of subject, predicate and object."""
    return split(left(line, length(line) - len(" .")), " ", 3)


def triple_columns(terms: Column) -> list[Column]:
    """Parse three serialized terms into the five triple columns, leaving IRIs expanded."""
    object_term = terms[2]
    is_iri = object_term.startswith("<")
    is_plain_literal = object_term.endswith('"')
    datatype = substring_index(object_term, "^^", -1)
    quoted = when(is_plain_literal, object_term).otherwise(
        regexp_replace(object_term, r"\^\^<[^<>]*>\z", "")
    )
    return [
        _parse_iri(terms[0]).alias("s"),
        _parse_iri(terms[1]).alias("p"),
        when(is_iri, _parse_iri(object_term))
        .otherwise(_parse_string(quoted))
        .alias("o"),
        when(is_iri, "iri").otherwise("literal").alias("o_kind"),
        when(is_plain_literal, _expand_prefix(XSD_STRING))
        .when(~is_iri, _parse_iri(datatype))
        .alias("o_type"),
    ]
