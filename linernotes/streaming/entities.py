"""Streaming jobs that update the entity store and the triple graph as exports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions import rdf
from linernotes.functions.records import content
from linernotes.model import FIELD_NAMES, RECORD_ORDER
from linernotes.operators.entities import current_records
from linernotes.sources import jsonld
from linernotes.sources.scratch import scratch_path
from linernotes.sources.store import Table, quarantine_table
from linernotes.sources.tables import read_table_stream, table_path
from linernotes.streaming.runner import deduplicate_stream, start_foreach_batch


def start_entity_dedup(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate records, appending the first occurrence of each to the table at `output`."""
    output_table = Table(records.sparkSession, output)
    new_records = deduplicate_stream(records.select(content())).drop("n_copies")
    return start_foreach_batch(new_records, output, output_table.append, interval)


def start_entity_upsert(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per URI into the table at `output`, regardless of arrival order."""
    output_table = Table(records.sparkSession, output, bucket_by="uri", grouped=True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.upsert(batch_df, ["uri"], batch_id, replaced=batch_df)

    latest_records = current_records(records, ["type_names", *FIELD_NAMES])
    return start_foreach_batch(latest_records, output, write_batch, interval)


def start_graph_append(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated triples from a stream of parsed lines to the table at `output`."""
    graph_table = Table(lines.sparkSession, output)
    quarantine = quarantine_table(lines.sparkSession, output, "lines")
    # Carry bad lines in the same stream, in the type property's row, to avoid parsing lines twice.
    bad_line = when(col("verdict") != jsonld.LOADED, struct(*jsonld.BAD_LINE_COLUMNS))
    properties = posexplode(rdf.property_values()).alias("property_no", "values")
    is_statement = col("value").isNotNull()
    is_bad_line = col("line").isNotNull()
    exploded_df = (
        lines.select("uri", bad_line.alias("line"), properties)
        .select("uri", "line", "property_no", explode_outer("values").alias("value"))
        .filter(is_statement | (is_bad_line & (col("property_no") == 0)))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Raw files have no line numbers, so identical lines in a file are deduplicated to one row.
        explode_copies = explode(sequence(lit(1), "n_copies"))
        quarantine.append(
            batch_df.filter(is_bad_line)
            .select("line", explode_copies)
            .select("line.*"),
            batch_id,
        )
        graph_table.append(
            batch_df.filter(is_statement).select(rdf.statement_triple()), batch_id
        )

    return start_foreach_batch(
        deduplicate_stream(exploded_df), output, write_batch, interval
    )


def stream_entity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of entity records from overlapping export runs."""
    output = scratch_path(spark, "distinct")
    records = read_table_stream(spark, data_dir, "entity_records")
    start_entity_dedup(records, output).awaitTermination()
    return Table(spark, output).read()


def stream_entity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current entities without letting late runs overwrite newer data."""
    output = scratch_path(spark, "current")
    records = read_table_stream(spark, data_dir, "entity_records")
    start_entity_upsert(records, output).awaitTermination()
    output_columns = (
        "uri",
        "kind",
        *RECORD_ORDER,
        "name",
        "url",
        "date_published",
        "rating_value",
    )
    return Table(spark, output).read().select(*output_columns)


def stream_graph_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the triple graph incrementally from incoming export files, deduplicating triples."""
    output = scratch_path(spark, "graph")
    lines = jsonld.stream_lines(spark, table_path(data_dir, "entity_lines"))
    start_graph_append(lines, output).awaitTermination()
    return Table(spark, output).read()
