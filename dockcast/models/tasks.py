"""Run a function on each station's rows inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORDS_PER_BATCH = 10_000


def apply_per_station(
    df: DataFrame, func: Callable[[pa.Table], Iterable[Mapping]], schema: str
) -> DataFrame:
    """Apply ``func`` to each station's rows, returning its records as ``station_id`` plus the ``schema`` columns.

    The input must be a 10-minute series or an aggregate of one, because raw readings per station are unbounded.
    """
    output_schema = StructType.fromDDL(f"station_id bigint, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        group_key = {"station_id": group["station_id"][0].as_py()}
        return pa.Table.from_pylist(
            [{**group_key, **record} for record in func(group)], arrow_schema
        )

    return df.groupBy("station_id").applyInArrow(process_group, output_schema)


def map_station_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.Table]], Iterable[Mapping]],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Like ``apply_per_station``, but call ``func`` once per partition so that stations can share work.

    ``func`` receives an iterator of per-station tables and must include ``station_id`` in its records.
    Input already partitioned by station into ``n_partitions`` is not shuffled again.
    """
    output_schema = StructType.fromDDL(f"station_id bigint, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        station_groups = groupby(
            _split_batches_by_station(batches),
            lambda batch: batch["station_id"][0].as_py(),
        )
        records = func(
            pa.Table.from_batches(station_batches)
            for _, station_batches in station_groups
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(records, _RECORDS_PER_BATCH)
        )

    return (
        df.repartition(n_partitions, "station_id")
        .sortWithinPartitions("station_id")
        .mapInArrow(process_partition, output_schema)
    )


def _split_batches_by_station(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["station_id"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))
