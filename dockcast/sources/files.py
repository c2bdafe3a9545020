"""File operations on any Hadoop-compatible file system (HDFS, an object store, local disk)."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from math import ceil
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from dockcast.session import (
    PARQUET_WRITE_CONF,
    SHUFFLE_PARTITIONS_KEY,
    SMALL_SPLIT_CONF,
    session_settings,
    get_task_count,
    get_unset_defaults,
)

# A time series row takes a few bytes in Parquet, but about 80 bytes in a sort or a hash table.
_STORED_BYTES_PER_TASK = 8 * 2**20
_SHUFFLED_BYTES_PER_TASK = 16 * 2**20
_ROWS_PER_SCAN = 4_000_000
_ROWS_HELD_PER_TASK = 500_000
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_locations(**locations: str | None) -> None:
    """Reject blank locations, which would otherwise resolve to the root or the working directory."""
    blank_names = [
        name for name, value in locations.items() if not value or not value.strip()
    ]
    if blank_names:
        raise ValueError(f"These locations must not be empty: {', '.join(blank_names)}")


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file. ``path`` must not already exist."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"Another writer has created {path}")


def _stored_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` in bytes. A folder with several input files is measured whole, in one call."""
    paths_by_folder = defaultdict(list)
    for path in map(unquote, rows.inputFiles()):
        paths_by_folder[path.rpartition("/")[0]].append(path)
    resolved_paths = (
        _resolve_hadoop_path(rows.sparkSession, folder if paths[1:] else paths[0])
        for folder, paths in paths_by_folder.items()
    )
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _count_parquet_rows(rows: DataFrame) -> tuple[int, int]:
    """Count the rows in the Parquet input files of ``rows``: in total, and in the largest task of a size-limited scan.

    Tasks read only the footers. Input that fits in a single split is not worth a Spark job and returns ``(0, 0)``.
    """
    if rows.isStreaming or _stored_bytes(rows) <= _STORED_BYTES_PER_TASK:
        return 0, 0
    paths = [
        _escape_glob(unquote(path))
        for path in rows.inputFiles()
        if path.endswith(".parquet")
    ]
    spark = rows.sparkSession
    settings = get_unset_defaults(
        spark, SMALL_SPLIT_CONF | {_LISTING_TASKS: str(get_task_count(spark))}
    )
    with limit_task_size(rows), session_settings(spark, settings):
        partition_counts_df = (
            spark.read.schema(StructType())
            .parquet(*paths)
            .groupBy(spark_partition_id())
            .count()
        )
        total_rows, max_partition_rows = partition_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    return total_rows or 0, max_partition_rows or 0


def estimate_task_count(
    rows: DataFrame, bytes_per_task: int = _STORED_BYTES_PER_TASK
) -> int:
    """Estimate a task count from the input size of ``rows``, so larger inputs get more tasks rather than larger ones."""
    return max(
        get_task_count(rows.sparkSession), ceil(_stored_bytes(rows) / bytes_per_task)
    )


def estimate_in_memory_task_count(rows: DataFrame) -> int:
    """Estimate a task count for in-memory processing from both input size and row count, to allow for compression."""
    total_rows, _ = _count_parquet_rows(rows)
    return max(estimate_task_count(rows), ceil(total_rows / _ROWS_HELD_PER_TASK))


def limit_task_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Cap the scan and shuffle partition sizes for ``rows`` inside a ``with`` block, regardless of input size.

    Spark's default sizes would give a task tens of millions of readings. Smaller session limits are preserved.
    """
    spark = rows.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": _STORED_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
    }
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key, str(limit))))
        for key, limit in limits.items()
    }
    n_partitions = int(
        spark.conf.get(_FIRST_PARTITIONS, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    settings[_FIRST_PARTITIONS] = max(
        n_partitions, ceil(_stored_bytes(rows) / _STORED_BYTES_PER_TASK)
    )
    return session_settings(spark, {key: str(value) for key, value in settings.items()})


def split_large_scans(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Shard the scan of ``rows`` if its Parquet row groups, which are not splittable, are too large for one task.

    Several tasks then read each row group, and each filters to one hash shard of ``keys``. An aggregation on those
    keys holds fewer of them in memory with no extra shuffle, whereas repartitioning would shuffle every row.
    """
    _, max_partition_rows = _count_parquet_rows(rows)
    n_shards = ceil(max_partition_rows / _ROWS_PER_SCAN)
    if n_shards <= 1:
        return rows
    shard = pmod(xxhash64(*keys), lit(n_shards))
    return reduce(
        DataFrame.union,
        (rows.filter(shard == shard_id) for shard_id in range(n_shards)),
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str = "error"
) -> None:
    """Write ``rows`` as Parquet, using a timestamp type that supports predicate pushdown."""
    spark = rows.sparkSession
    with session_settings(
        spark, PARQUET_WRITE_CONF | get_unset_defaults(spark, SMALL_SPLIT_CONF)
    ):
        rows.write.parquet(path, mode, partition_by)


def create_temp_subfolder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. Only that folder is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_subfolder(
    spark: SparkSession, parent: str, prefix: str
) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the ``with`` block exits."""
    path = create_temp_subfolder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
