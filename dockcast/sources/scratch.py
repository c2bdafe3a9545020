"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockcast.session import is_local
from dockcast.sources.files import (
    short_lived_subfolder,
    create_temp_subfolder,
    write_parquet,
)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under the cluster's ``spark.checkpoint.dir``."""
    return create_temp_subfolder(spark, _get_shared_folder(spark), "dockcast")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockcast-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the query planner
    accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block and clean up on exit, so streams do not fill up scratch storage."""
    with short_lived_subfolder(
        rows.sparkSession, _get_shared_folder(rows.sparkSession), "dockcast"
    ) as folder:
        yield _write_and_reload(rows, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
