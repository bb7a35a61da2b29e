"""Move partition directories into a custom layout that Spark cannot write directly."""

from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.functions import count

from linernotes.sources.filesystem import FileSystem
from linernotes.sources.scratch import stage

_FOLDERS_PER_TASK = 1000


def move_partitions(spark: SparkSession, source: str, root: str, layout: str) -> None:
    """Move the files in each `<source>/<column>=<value>/` into `<root>/<layout>/`.

    The partition value replaces the `*` in `layout`. Each file is always in exactly one of the two
    locations, so an interrupted move is safe to retry. Executors move the files using Arrow. If
    Arrow cannot open the file system, the driver moves them sequentially through Hadoop.
    """
    filesystem = FileSystem(spark, source)
    if not filesystem.exists(source):
        return
    if not _move_in_tasks(spark, filesystem.uri(source), filesystem.uri(root), layout):
        for path in filesystem.glob(f"{source}/*=*/part-*"):
            _, partition_dir, file_name = path.rsplit("/", 2)
            target = layout.replace("*", unquote(partition_dir.partition("=")[2]))
            filesystem.rename(path, f"{root}/{target}/{file_name}")


def _move_in_tasks(spark: SparkSession, source: str, root: str, layout: str) -> bool:
    """Move partitions on the executors. Return False if they cannot open the file system."""

    def list_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition directories, or a single null if the file system cannot be opened."""
        paths = [None]
        with suppress(OSError, pa.ArrowException):
            filesystem, path = fs.FileSystem.from_uri(source)
            entries = filesystem.get_file_info(fs.FileSelector(path))
            paths = [entry.path for entry in entries if "=" in entry.base_name]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def move_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                target = f"{root_path}/{layout.replace('*', unquote(folder.rpartition('=')[2]))}"
                filesystem.create_dir(target.rpartition("/")[0])
                if filesystem.get_file_info(target).type == fs.FileType.NotFound:
                    filesystem.move(folder, target)
                for file in filesystem.get_file_info(
                    fs.FileSelector(folder, allow_not_found=True)
                ):
                    filesystem.move(file.path, f"{target}/{file.base_name}")
            yield batch

    folders = stage(
        spark.range(1, numPartitions=1).mapInArrow(list_folders, "path string")
    )
    n_rows, n_folders = folders.select(count("*"), count("path")).first()
    if n_folders < n_rows:
        return False
    n_tasks = n_folders // _FOLDERS_PER_TASK + 1
    moved = folders.repartition(n_tasks, "path").mapInArrow(
        move_folders, folders.schema
    )
    moved.write.format("noop").mode("append").save()
    return True
