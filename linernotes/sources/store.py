"""Plain Parquet output tables that can be updated without exposing partial writes.

`mode("overwrite")` deletes the old data before the new data is complete, and `mode("append")`
duplicates rows when a job is retried. Here each commit is first written to a staging folder. The
folders it replaces are then moved to `_superseded/`, and it is renamed to `commit=<n>`. As a
result, `spark.read.parquet(location)` never reads a row twice, and no data is deleted. Only one job
may use a table at a time.
"""

import json
import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linernotes.operators.joins import null_safe_anti_join
from linernotes.session import shuffle_partitions, unless_set
from linernotes.sources.filesystem import FileSystem, publish_atomically
from linernotes.sources.scratch import stage

_CHANGE_METADATA_FILE = "_change.json"
_APPENDS_PER_COMPACTION = 8

_log = logging.getLogger(__name__)


class Table:
    """A table at `location`, optionally partitioned by `partition_by` or a hash of `bucket_by`.

    A new table has one bucket per shuffle partition of the session. Each write uses the next commit
    number unless one is given. Streams pass their batch ID, which makes replays idempotent: a write
    whose commit number is already used is skipped and returns False. Re-read the table after a write.

    `grouped` indicates that incoming rows are the staged output of an aggregation by
    `hash_prefixed_keys([bucket_by])`. A new table then aligns its buckets with that aggregation's
    partitions, so these rows are written without a shuffle. An existing table keeps its bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str = "",
        bucket_by: str = "",
        grouped: bool = False,
    ) -> None:
        self.location = location.rstrip("/")
        self._spark = spark
        self._files = FileSystem(spark, location)
        self._bucket_by = bucket_by
        self._partition = "bucket" if bucket_by else partition_by
        self._grouped = grouped and bool(bucket_by)

    def beside(self, name: str, **layout: str) -> "Table":
        """Return an auxiliary table stored in this table's hidden `_working` folder."""
        return Table(self._spark, f"{self.location}/_working/{name}", **layout)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.next_commit() > 0

    def next_commit(self) -> int:
        """Return the next commit number."""
        return max(self._commits(), default=-1) + 1

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If `near` is given, prune to the partitions that its rows map to."""
        return self._scan(self._commits(), self._partitions_of(near))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that are not in the table, using null-safe equality."""
        return (
            null_safe_anti_join(df, self.read(near=df), df.columns)
            if self.exists()
            else df
        )

    def append(self, df: DataFrame, commit: int | None = None) -> bool:
        """Append `df`. Every 8th commit compacts the last 7, every 64th the last 63, and so on."""
        commit_id, span = self.next_commit() if commit is None else commit, 1
        while commit_id and commit_id % (span * _APPENDS_PER_COMPACTION) == 0:
            span *= _APPENDS_PER_COMPACTION
        to_compact = [
            prior_id for prior_id in self._commits() if prior_id > commit_id - span
        ]
        df = self._scan(to_compact).unionByName(df) if to_compact else df
        return self._change(
            df, commit_id, [f"commit={prior_id}" for prior_id in to_compact]
        )

    def append_missing(self, df: DataFrame, commit: int | None = None) -> bool:
        """Append the rows of `df` that are not already in the table."""
        return self.append(self.missing(df), commit)

    def replace(self, df: DataFrame, commit: int | None = None) -> bool:
        """Overwrite the entire table with `df`."""
        return self._change(
            df, commit, [f"commit={prior_id}" for prior_id in self._commits()]
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        commit: int | None = None,
        replaced: DataFrame | None = None,
    ) -> bool:
        """Remove stored rows that match `replaced` (default: `df`) on `key`, and insert `df`.

        Only the partitions that the rows of `replaced` map to are rewritten.
        """
        if not self.exists():
            return self.replace(df, commit)
        if replaced is None:
            df = replaced = stage(df)
        affected_partitions = self._partitions_of(replaced)
        retained_df = null_safe_anti_join(
            self._scan(self._commits(), affected_partitions), replaced, key
        )
        if self._grouped and (layout := self._layout())["grouped"]:
            # Grouped writes skip the shuffle, so rebalance the retained rows by bucket here. They
            # are still partitioned by the join or by their source files.
            retained_df = (
                self._placed(retained_df, layout)
                .hint("rebalance", "bucket")
                .drop("bucket")
            )
        df = df.unionByName(retained_df)
        if affected_partitions is None:
            return self.replace(df, commit)
        superseded = []
        affected_folders = {
            f"{self._partition}={value}" for value in affected_partitions
        }
        for folder in (f"commit={prior_id}" for prior_id in self._commits()):
            partition_folders = self._files.names(
                f"{self.location}/{folder}", f"{self._partition}="
            )
            stale = [
                f"{folder}/{name}"
                for name in partition_folders
                if unquote(name) in affected_folders
            ]
            superseded += [folder] if len(stale) == len(partition_folders) else stale
        return self._change(df, commit, superseded)

    def _change(self, df: DataFrame, commit: int | None, superseded: list[str]) -> bool:
        next_id = self.next_commit()
        commit_id = next_id if commit is None else commit
        if commit_id < next_id:
            return False
        layout = self._layout()
        metadata = {"number": commit_id, "superseded": superseded, **layout}
        metadata["schema"] = df.schema.jsonValue()

        def write_commit(folder: str) -> None:
            self._write(df, folder, layout)
            self._files.write_text(
                f"{folder}/{_CHANGE_METADATA_FILE}", json.dumps(metadata)
            )
            if _log.isEnabledFor(logging.INFO):
                n_rows = self._spark.read.schema(df.schema).parquet(folder).count()
                _log.info("wrote %d rows for %s", n_rows, self.location)

        name = "_next" if superseded else f"commit={commit_id}"
        publish_atomically(self._spark, f"{self.location}/{name}", write_commit)
        self._finish_swap()
        return True

    def _write(self, df: DataFrame, folder: str, layout: dict) -> None:
        output_df = self._placed(df, layout) if self._partition else df
        if self._grouped and layout["grouped"]:
            # Each task reads roughly one bucket and only sorts if it encounters a second one.
            bucket_per_task_conf = {
                "spark.sql.files.minPartitionNum": str(layout["n_buckets"]),
                "spark.sql.maxConcurrentOutputFileWriters": "2",
            }
            with unless_set(self._spark, bucket_per_task_conf):
                output_df.write.partitionBy("bucket").parquet(folder)
        elif column := self._partition:
            output_df.hint("rebalance", column).write.partitionBy(column).parquet(
                folder
            )
        else:
            df.write.parquet(folder)

    def _finish_swap(self) -> None:
        """Finalize any pending commit, including one left by an interrupted job."""
        if self._files.exists(f"{self.location}/_next"):
            metadata = self._note("_next")
            archive_path = f"{self.location}/_superseded/{metadata['number']}"
            for folder in metadata["superseded"]:
                if self._files.exists(old_path := f"{self.location}/{folder}"):
                    self._files.rename(old_path, f"{archive_path}/{folder}")
            self._files.rename(
                f"{self.location}/_next", f"{self.location}/commit={metadata['number']}"
            )

    def _commits(self) -> list[int]:
        self._finish_swap()
        return [
            int(name.partition("=")[2])
            for name in self._files.names(self.location, "commit=")
        ]

    def _note(self, folder: str = "") -> dict:
        if not folder and not self.exists():
            raise FileNotFoundError(f"no table at {self.location}")
        folder = folder or f"commit={self.next_commit() - 1}"
        return json.loads(
            self._files.read_text(f"{self.location}/{folder}/{_CHANGE_METADATA_FILE}")
        )

    def _layout(self) -> dict:
        """Return the bucket layout, which is immutable after the first commit."""
        if not self.exists():
            return {
                "n_buckets": shuffle_partitions(self._spark),
                "grouped": self._grouped,
            }
        metadata = self._note()
        return {
            "n_buckets": metadata["n_buckets"],
            "grouped": metadata.get("grouped", False),
        }

    def _placed(self, df: DataFrame, layout: dict) -> DataFrame:
        return df.withColumn(self._partition, self._partition_value(layout))

    def _partition_value(self, layout: dict) -> Column:
        if not self._bucket_by:
            return col(self._partition)
        key_hash = xxhash64(self._bucket_by)
        if layout["grouped"]:
            # Match Spark's hash partitioning for an aggregation by `hash_prefixed_keys`.
            key_hash = F.hash(key_hash, self._bucket_by)
        return pmod(key_hash, lit(layout["n_buckets"])).cast("int")

    def _partitions_of(self, df: DataFrame | None) -> list | None:
        if df is None or not self._partition:
            return None
        partition_value = self._partition_value(self._layout())
        return df.select(collect_set(partition_value)).first()[0]

    def _scan(self, commits: list[int], partitions: list | None = None) -> DataFrame:
        schema = StructType.fromJson(self._note()["schema"])
        read_schema = (
            StructType(list(schema)).add("bucket", "integer")
            if self._bucket_by
            else schema
        )
        folders = [f"{self.location}/commit={commit_id}" for commit_id in commits]
        df = self._spark.read.load(
            folders, "parquet", read_schema, basePath=self.location
        )
        if partitions is not None:
            df = df.filter(col(self._partition).isin(partitions))
        return df.select(*schema.names)


def quarantine_table(spark: SparkSession, output: str, name: str) -> Table:
    """Return the quarantine table for input rejected by the job that writes to `output`.

    The leading underscore makes Spark skip the folder when reading `output`.
    """
    return Table(spark, f"{output.rstrip('/')}/_quarantine/{name}")
