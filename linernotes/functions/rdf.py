"""Expressions for converting records to RDF triples and for filtering triples.

A triple is a row `(s, p, o, o_kind, o_type)` in which vocabulary terms are prefixed names. Records
are first converted to a compact intermediate form, *statements* `(uri, property_no, value)`.
Property 0 is the record's type, and its fields follow in order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, lit, when

from linernotes.functions.records import values_of
from linernotes.model import FIELDS, Shape

TRIPLE_COLUMNS = ("s", "p", "o", "o_kind", "o_type")
RDF_TYPE = "rdf:type"
XSD_STRING = "xsd:string"
XSD_INTEGER = "xsd:integer"

_SHAPE_TYPES = {Shape.TEXT: XSD_STRING, Shape.INTEGER: XSD_INTEGER}
_PREDICATES = [RDF_TYPE, *(f"schema:{field.json_name}" for field in FIELDS)]
_LITERAL_TYPES = [None, *(_SHAPE_TYPES.get(field.shape) for field in FIELDS)]


def class_iri(class_name: Column) -> Column:
    """Return the prefixed name of a class. All but the root class come from schema.org."""
    return concat(
        when(class_name == "Resource", "rdfs:").otherwise("schema:"), class_name
    )


def property_values() -> Column:
    """Return the current record's values as one array per property, indexed by property number."""
    return array("type_names", *map(values_of, FIELDS))


def statement_triple() -> list[Column]:
    """Expand the statement in the current row into the five triple columns."""
    property_no = col("property_no")
    value = col("value")
    literal_type = lit(_LITERAL_TYPES)[property_no]
    return [
        col("uri").alias("s"),
        lit(_PREDICATES)[property_no].alias("p"),
        when(property_no == 0, class_iri(value)).otherwise(value).alias("o"),
        when(literal_type.isNull(), "iri").otherwise("literal").alias("o_kind"),
        literal_type.alias("o_type"),
    ]


def is_type_triple() -> Column:
    """Check whether the triple assigns a class to its subject."""
    return (col("p") == RDF_TYPE) & (col("o_kind") == "iri")


def is_link() -> Column:
    """Check whether the triple references another entity. IRI-like literals do not count."""
    return (col("p") != RDF_TYPE) & (col("o_kind") == "iri")


def integer_object() -> Column:
    """Cast the triple's object to bigint; null unless it is a well-formed integer literal."""
    is_integer = (col("o_kind") == "literal") & (col("o_type") == XSD_INTEGER)
    return when(
        is_integer & col("o").rlike(r"^[+-]?[0-9]+\z"), col("o").try_cast("bigint")
    )
