"""Readers for feed data: folders of JSON snapshots and Parquet tables."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.sources.files import is_file
from dockcast.sources.schemas import INPUT_TABLE_SCHEMAS
from dockcast.sources.scratch import create_scratch_folder
from dockcast.sources.warehouse import Warehouse

LANDING_FORMATS = ("json", "parquet")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Stream a Parquet table from a growing folder or a single file."""
    if is_file(spark, path):
        # The streaming file source only accepts folders and globs, so wrap the filename in a glob pattern.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return spark.readStream.options(**options).schema(schema).parquet(path)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    landing_format: str = "json",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream snapshot files as rows of ``file_id, feed_id, filename, arrived_at, body``.

    With ``landing_format="json"``, ``path`` contains the raw files, in one folder per feed. ``file_id``
    is then a hash of the file path, ``feed_id`` is a hash of its folder, and ``modified_at`` gives the
    delivery order. With ``"parquet"``, ``path`` is a table of such rows, which avoids storing millions
    of small files. Each micro-batch reads up to ``max_batch_bytes``, or all new files if it is not set.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    if _is_table_format(landing_format):
        return read_parquet_stream(
            spark, path, INPUT_TABLE_SCHEMAS["landing_files"], **options
        )
    text_df = spark.readStream.options(**options).text(
        path, wholetext=True, recursiveFileLookup=True
    )
    return _with_file_metadata(text_df.toDF("body"))


def read_landing(
    spark: SparkSession, path: str, landing_format: str = "json"
) -> DataFrame:
    """Read the same rows as :func:`read_landing_stream` in batch mode."""
    if _is_table_format(landing_format):
        return spark.read.schema(INPUT_TABLE_SCHEMAS["landing_files"]).parquet(path)
    return _with_file_metadata(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True).toDF("body")
    )


def empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id, feed_id, filename`` for a folder's zero-byte files, which Spark lists but never reads."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    listed_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    scanned_df = files_df.select(*_file_key_columns(col("_metadata.file_path")))
    return listed_df.select(*_file_key_columns(col("path"))).join(
        scanned_df, "file_id", "left_anti"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON snapshots as bronze rows with an inferred schema, to explore fields that the bronze schema drops."""
    documents_df = _with_file_metadata(
        spark.read.json(path, multiLine=True, recursiveFileLookup=True)
    )
    return documents_df.withColumnsRenamed(
        {"file_id": "snapshot_id", "arrived_at": "ingestion_time"}
    )


def _is_table_format(landing_format: str) -> bool:
    if landing_format not in LANDING_FORMATS:
        raise ValueError(
            f"Unknown landing format {landing_format!r}; use one of {LANDING_FORMATS}"
        )
    return landing_format == "parquet"


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    modified_at = col("_metadata.file_modification_time")
    path = col("_metadata.file_path")
    return files_df.select(
        *_file_key_columns(path),
        modified_at.alias("arrived_at"),
        modified_at.alias("modified_at"),
        "*",
    )


def _file_key_columns(path: Column) -> list[Column]:
    filename = url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))
    # Normalize the URI, since file listings and scans put different numbers of slashes after the scheme.
    path = regexp_replace(path, "^([^:/]+):/+", "$1:/")
    folder = regexp_replace(path, "/[^/]*$", "")
    return [
        xxhash64(path).alias("file_id"),
        xxhash64(folder).alias("feed_id"),
        filename.alias("filename"),
    ]


@dataclass(frozen=True)
class DataFolder:
    """A read-only folder with one ``<name>.parquet`` per input table."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with its declared schema, or with a pruned ``schema`` if given."""
        return self.spark.read.schema(schema or INPUT_TABLE_SCHEMAS[name]).parquet(
            self.location(name)
        )

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Read a table as a stream, optionally pruned to ``columns``."""
        fields = [
            field
            for field in StructType.fromDDL(INPUT_TABLE_SCHEMAS[name])
            if not columns or field.name in columns
        ]
        return read_parquet_stream(self.spark, self.location(name), StructType(fields))

    def scratch_warehouse(self, *table_names: str) -> Warehouse:
        """Create a scratch warehouse seeded with the named tables from this folder."""
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark), "main")
        for name in table_names:
            warehouse.table(
                "predictions" if name == "stored_predictions" else name
            ).adopt(self.location(name))
        return warehouse
