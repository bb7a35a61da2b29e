"""Read and write folders of Turtle files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from linernotes.functions import turtle
from linernotes.functions.lists import evaluate_once


def write_turtle(triples: DataFrame, folder: str) -> None:
    """Write UTF-8 Turtle, one triple per line. Each part file is a standalone document."""
    triples.withColumns(turtle.expand_prefixes()).select(
        turtle.serialize_triple()
    ).write.text(folder)


def read_turtle(spark: SparkSession, folder: str) -> DataFrame:
    """Read triples written by `write_turtle`. Other Turtle syntax is not supported."""
    terms = spark.read.text(folder).select(
        turtle.split_terms(col("value")).alias("terms")
    )
    parsed_df = terms.select(
        evaluate_once(struct(turtle.triple_columns(col("terms")))).alias("triple")
    )
    return parsed_df.select("triple.*").withColumns(turtle.compact_iris())
