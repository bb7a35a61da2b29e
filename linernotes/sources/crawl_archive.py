"""The archive of exports: JSON-LD lines in `v=1/<name>/data.jsonlines/`, named after their crawl.

One run usually adds lines to many folders, which no single rename can do. So a run is first
published whole under `_runs/`, together with its bookkeeping, and only then are its files moved to
their folders. Each file is in exactly one of the two places, and the next run finishes any moves
that a stop interrupted: no line is lost or doubled.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    substr,
    substring_index,
    unhex,
    url_decode,
    when,
)

from linernotes.operators.joins import skew_join
from linernotes.session import run_concurrently, unless_set
from linernotes.sources import jsonld
from linernotes.sources.filesystem import FileSystem, publish_atomically
from linernotes.sources.moves import move_partitions

# Metadata and quarantine tables that a run may store alongside its lines.
CRAWLS = "crawls"
RESPONSES = "responses"
MIGRATED_FILES = "files"
BAD_RESPONSES = "quarantine/responses"
INVALID_ENTRIES = "quarantine/entries"
BAD_LINES = "quarantine/lines"

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Directory names that Hadoop or Spark would treat as hidden, reject or misinterpret.
_UNSAFE_FOLDER_PATTERN = r"\A(?:[._]|\z)|[\p{Cntrl}%:*?\[\]{}\\]"


def _encode_folder_name(name: Column) -> Column:
    encoded = concat(lit("%"), F.hex(name))
    return when(name.rlike(_UNSAFE_FOLDER_PATTERN), encoded).otherwise(name)


def _decode_folder_name(folder: Column) -> Column:
    decoded = unhex(substr(folder, lit(2))).cast("string")
    return when(folder.startswith("%"), decoded).otherwise(folder)


class CrawlArchive:
    """The export archive at `location`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._spark = spark
        self._files = FileSystem(spark, location)

    def runs(self) -> list[int]:
        """Return the IDs of the committed runs, oldest first."""
        return sorted(
            int(path.rpartition("-")[2]) for path in self._files.glob(self._run("*"))
        )

    def add(
        self,
        lines: DataFrame,
        tables: Mapping[str, DataFrame],
        run_id: int | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Append `(export_name, line_text)` rows and the run's tables. Idempotent per run ID."""

        def write_run(temp_dir: str) -> None:
            with_folder = lines.withColumn(
                "folder", _encode_folder_name(col("export_name"))
            )
            ordered = with_folder.sortWithinPartitions("folder", *order).select(
                "line_text", "folder"
            )
            writes = [
                partial(ordered.write.partitionBy("folder").text, f"{temp_dir}/lines")
            ]
            writes += [
                partial(df.write.parquet, f"{temp_dir}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self._spark, *writes)

        if run_id is None:
            last_run_id = max(self.runs(), default=-1)
            self._deliver(last_run_id)
            run_id = last_run_id + 1
        publish_atomically(self._spark, self._run(run_id), write_run)
        self._deliver(run_id)

    def unlisted(self, df: DataFrame, table: str, key: str) -> DataFrame:
        """Return the rows whose `key` is not recorded in any run's metadata `table`."""
        if not self._files.glob(f"{self._run('*')}/{table}"):
            return df
        return skew_join(df, self.read_table(table), key, "left_anti")

    def read_table(self, name: str) -> DataFrame:
        """Read a metadata or quarantine table across all runs."""
        return self._spark.read.parquet(f"{self._run('*')}/{name}")

    def read_exports(self) -> DataFrame:
        """Read all exported records, each with the `export_name` it was added under."""
        uri_segment = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        name = _decode_folder_name(
            url_decode(replace(uri_segment, lit("+"), lit("%2B")))
        )
        has_lines = self._files.exists(
            f"{self.location}/{jsonld.EXPORT_FILES.partition('/')[0]}"
        )
        paths = [f"{self.location}/{jsonld.EXPORT_FILES}"] if has_lines else []
        # Cap the listing parallelism: by default, Spark starts one task per crawl to list files.
        listing_tasks = str(self._spark.sparkContext.defaultParallelism)
        with unless_set(self._spark, {_LISTING_PARALLELISM: listing_tasks}):
            return jsonld.read_written_records(
                self._spark, paths, name.alias("export_name")
            )

    def read_records(self) -> DataFrame:
        """Read all exported records, deriving `crawl_id` from the directory name."""
        exports = self.read_exports().withColumnRenamed("export_name", "crawl_id")
        return exports.withColumn("crawl_id", col("crawl_id").try_cast("bigint"))

    def _run(self, run_id: int | str) -> str:
        return f"{self.location}/_runs/run-{run_id}"

    def _deliver(self, run_id: int) -> None:
        move_partitions(
            self._spark,
            f"{self._run(run_id)}/lines",
            self.location,
            jsonld.EXPORT_FILES,
        )
