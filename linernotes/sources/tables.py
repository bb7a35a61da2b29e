"""Readers for the landed Parquet tables, stored in one data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linernotes.functions.records import unwrap_links
from linernotes.model import LINK_FIELDS
from linernotes.schemas import TABLES
from linernotes.sources.filesystem import FileSystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_table(location: str) -> bool:
    """Return whether `location` refers to a landed Parquet table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def _unwrap_link_columns(df: DataFrame, name: str) -> DataFrame:
    if name != "entity_records":
        return df
    return df.withColumns({f.name: unwrap_links(f, col(f.name)) for f in LINK_FIELDS})


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the file or folder at `location`, which should have all the columns of table `name`.

    Link columns of entity records are unwrapped to their target URIs.
    """
    schema = TABLES[name]
    return _unwrap_link_columns(
        spark.read.schema(schema).parquet(location).select(*schema.names), name
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema that `scan_table` returns for table `name`."""
    return _unwrap_link_columns(spark.createDataFrame([], TABLES[name]), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return scan_table(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `scan_table`, but stream files as they arrive at `location`."""
    if FileSystem(spark, location).is_file(location):
        # The file source requires a directory or a glob, so express a single file as a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _unwrap_link_columns(reader.parquet(location), name)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` as a stream."""
    return stream_table(spark, table_path(data_dir, name), name)
