"""Spark session setup for the CLI.

Results do not depend on session settings, so any session works. These defaults only tune
performance and never override values set by the cluster or `spark-submit`.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds the partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let iterative jobs reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Parquet row group size in scratch space. Spark cannot split a row group across tasks.
SCRATCH_ROW_GROUP_BYTES = "linernotes.scratch.rowGroupBytes"

# Target bytes per task for shuffles that are sized by data volume.
SHUFFLE_TASK_BYTES = "linernotes.shuffle.taskBytes"

# Tables are small in local mode, so small input splits are needed to use every core.
_SMALL_SPLITS = {
    "spark.sql.files.openCostInBytes": "256k",
    SCRATCH_ROW_GROUP_BYTES: str(2**19),
}


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, applying the library's defaults to unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults |= _SMALL_SPLITS
    _apply_defaults(spark, defaults)
    return spark


def get_cli_session(app_name: str) -> SparkSession:
    """Return the session configured by `spark-submit`, or create one with the web UI disabled."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return get_session(
        app_name, {} if is_spark_submit else {"spark.ui.enabled": "false"}
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle.

    Waits for all steps to finish, then returns their results or raises the first failure.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps whose small input must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
