"""Run streaming queries with the ``availableNow`` trigger: process all available data, then stop."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from dockcast import session
from dockcast.sources.files import require_locations
from dockcast.sources.table import Table

log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# On a cluster, use RocksDB to keep state on disk rather than on the executor heap.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
}
# On a local file system, the default checkpoint file manager runs shell commands for every rename.
_LOCAL_DEFAULTS = session.SMALL_SPLIT_CONF | {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}
# Disable row count tracking, which costs RocksDB an extra key lookup on every write and eviction.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
_WRITTEN, _SKIPPED = "written", "skipped"


@dataclass(frozen=True)
class StreamReport:
    """Row counts for one run of a streaming query, summed over its micro-batches.

    Attributes:
        rows_read: Rows read from the source.
        rows_written: Rows written to the sink.
        rows_late: Rows dropped by the watermark. Streaming aggregations count them per key.
        rows_skipped: Source rows counted as invalid by :func:`observe_skipped_rows`.
    """

    rows_read: int
    rows_written: int
    rows_late: int
    rows_skipped: int


def observe_skipped_rows(stream: DataFrame, is_skipped: Column) -> DataFrame:
    """Add an observed metric that counts rows matching ``is_skipped`` for the report, without an extra pass."""
    return stream.observe(_SKIPPED, count_if(is_skipped).alias("n"))


def append_to_files(stream: DataFrame, path: str, checkpoint: str) -> StreamReport:
    """Append a stream, exactly once, to a Parquet folder that downstream streams can read."""
    writer = (
        _observe_written_rows(stream).writeStream.format("parquet").option("path", path)
    )
    return _run_to_completion(stream.sparkSession, writer, checkpoint)


def append_to_table(
    stream: DataFrame, table: Table, checkpoint: str, output_mode: str = "append"
) -> StreamReport:
    """Append each micro-batch of a stream to a table, exactly once."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        table.append(batch_df, label)

    return for_each_batch(
        _observe_written_rows(stream), append_batch, checkpoint, output_mode
    )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamReport:
    """Call ``batch_handler(batch_df, label)`` for each micro-batch.

    After a failure, the batch is replayed with the same label, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}/{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _run_to_completion(stream.sparkSession, writer, checkpoint, settings)


def _observe_written_rows(stream: DataFrame) -> DataFrame:
    return stream.observe(_WRITTEN, count("*").alias("n"))


def _run_to_completion(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    settings: Mapping[str, str] | None = None,
) -> StreamReport:
    require_locations(checkpoint=checkpoint)
    base_settings = session.PARQUET_WRITE_CONF | {
        # AQE does not coalesce state partitions, and their number is fixed by the first run.
        session.SHUFFLE_PARTITIONS_KEY: str(session.get_task_count(spark)),
        # The final no-data micro-batch evicts expired state and persists the watermark for the next run.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        # Retain all progress updates so the report covers every micro-batch, not just the last 100.
        "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
    }
    base_settings |= session.get_unset_defaults(
        spark, _LOCAL_DEFAULTS if session.is_local(spark) else _CLUSTER_DEFAULTS
    )
    base_settings |= session.get_unset_defaults(spark, _STATE_DEFAULTS)
    # A query copies the session config at startup, so the overrides are only needed around start().
    with session.session_settings(spark, base_settings | dict(settings or {})):
        query = writer.trigger(availableNow=True).start(
            queryName=checkpoint, checkpointLocation=checkpoint
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    progress_updates = query.recentProgress

    def sum_observed_metric(name: str) -> int:
        return sum(
            progress.observedMetrics[name].n
            for progress in progress_updates
            if name in progress.observedMetrics
        )

    report = StreamReport(
        rows_read=sum(progress.numInputRows for progress in progress_updates),
        rows_written=sum_observed_metric(_WRITTEN),
        rows_late=sum(
            op.numRowsDroppedByWatermark
            for progress in progress_updates
            for op in progress.stateOperators
        ),
        rows_skipped=sum_observed_metric(_SKIPPED),
    )
    log.debug(
        "Drained the stream of %s in %d micro-batches",
        checkpoint,
        len(progress_updates),
    )
    return report
