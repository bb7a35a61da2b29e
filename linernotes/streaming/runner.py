"""Shared streaming helpers: checkpointing, idempotent batches, and skew-safe deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from linernotes.session import unless_set
from linernotes.sources.filesystem import FileSystem
from linernotes.sources.scratch import scratch_scope, stage

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` with each micro-batch and its ID.

    The query triggers every `interval`, such as `"5 minutes"`; without an interval, it processes
    all available data and stops. On restart Spark replays the last batch with the same ID, so
    `write_batch` must commit idempotently by batch ID. The checkpoint is stored inside `output_dir`
    so that it always stays with the tables its batch IDs refer to.
    """
    spark = df.sparkSession
    output_dir = output_dir.rstrip("/")
    fs = FileSystem(spark, output_dir)
    checkpoint_dir = f"{output_dir}/_progress"
    if not fs.exists(checkpoint_dir) and fs.glob(f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} holds data that this stream did not write")

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging updates the state store exactly once, however often `write_batch` reads the batch,
        # and moves the batch to a session where adaptive query execution can split skewed joins.
        with scratch_scope(spark):
            write_batch(stage(batch_df, spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with unless_set(spark, _ROCKSDB_STATE_CONFIG):
        return (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(run_batch)
            .trigger(**trigger)
            .start()
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row and its `n_copies` only in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates map-side first. The state holds the timestamps of the first and last batch
    that contained the row, which are equal only during the first batch.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(df.columns)
        .agg(count("*").alias("n_copies"), is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
