"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and gives
later steps column pruning and true sizes to plan with.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from linernotes.session import SCRATCH_ROW_GROUP_BYTES, is_local, shuffle_partitions
from linernotes.sources.filesystem import FileSystem

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _current_folder(spark: SparkSession) -> str:
    shared_root = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_root)
    if key not in _application_folders:
        folder, _ = FileSystem(spark, shared_root).temporary_folder(
            shared_root, "linernotes"
        )
        _application_folders[key] = folder
    return _scoped_folder.get() or _application_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or `scratch_scope` ends."""
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running streams do not leak storage."""
    parent = _current_folder(spark)
    folder, cleanup = FileSystem(spark, parent).temporary_folder(parent, "scope")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        cleanup()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `df` to Parquet and read it back in `spark` (default: the session of `df`)."""
    spark = spark or df.sparkSession
    parent = _current_folder(spark)
    folder, cleanup = FileSystem(spark, parent).new_folder(parent, "stage")
    writer = df.write.mode("append")
    if row_group_bytes := spark.conf.get(SCRATCH_ROW_GROUP_BYTES, None):
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(folder)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    _cleanup_callbacks[staged_df] = cleanup
    return staged_df


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `stage`, but bucketed by `key` so joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"linernotes_stage_{uuid4().hex}"
    writer = df.write.bucketBy(shuffle_partitions(spark), key)
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    # Bucketing metadata requires a catalog table. Dropping it is safe: the scan retains the bucket
    # spec, and dropping an external table does not delete its files.
    staged_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def drop_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. They must not be read again."""
    for df in staged_dfs:
        _cleanup_callbacks.pop(df)()
