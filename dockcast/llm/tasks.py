"""Run numpy code over the texts of a corpus inside Spark tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.llm.arrays import batch_by_size
from dockcast.llm.frames import named
from dockcast.session import session_settings, get_unset_defaults
from dockcast.sources.scratch import materialize

_SLICE_BYTES = 4 * 2**20
# Slightly less than two slices, because a batch includes the row that pushes it over the limit.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "7680k"}


class CachedBroadcast[T]:
    """Broadcasts an object of bounded size and deserializes it once per Python worker.

    Anything the object caches therefore persists across tasks on the same worker.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        """Return the process-local copy, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Use small Arrow batches within a ``with`` block. Spark defaults to 64 MB, and a task holds several at once."""
    return session_settings(spark, get_unset_defaults(spark, _SMALL_BATCHES))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the cluster's scratch space using small Arrow batches, and read it back."""
    with small_arrow_batches(df.sparkSession):
        return materialize(df)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches into row slices with a few megabytes in a binary column, and yield (slice, column) pairs."""
    for batch in batches:
        for row_slice in batch_by_size(
            pc.binary_length(batch[column]).to_numpy(), _SLICE_BYTES
        ):
            yield batch[row_slice], batch[column][row_slice].cast(pa.large_binary())
    # Release pooled Arrow memory, as the worker's next task may need it for numpy.
    pa.default_memory_pool().release_unused()


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, numpy arrays or lists."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``batch_fn`` to the document texts and return ``keep_cols`` followed by the columns in ``schema``.

    ``batch_fn`` takes a binary array of texts and returns the new columns, each with one value per text.
    """
    return map_binary(docs, text_bytes(), batch_fn, schema, keep_cols)


def map_binary(
    docs: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply ``batch_fn`` to any binary column, as in ``map_texts``. ``input_col`` must not contain nulls."""
    added_schema = StructType.fromDDL(schema)
    passthrough_df = docs.select(*map(named, keep_cols)).drop(*added_schema.names)
    result_schema = StructType(passthrough_df.schema.fields + added_schema.fields)
    result_arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, values in slice_batches(batches, 0):
            yield to_record_batch(
                [*batch.columns[1:], *batch_fn(values)], result_arrow_schema
            )

    passthrough_cols = [
        named(name).alias(f"kept_{index}")
        for index, name in enumerate(passthrough_df.columns)
    ]
    return docs.select(input_col.alias("value"), *passthrough_cols).mapInArrow(
        process_partition, result_schema
    )
