"""Versioned Parquet tables with atomic writes.

Plain Parquet has no MERGE and cannot be overwritten while it is being read. Each write therefore
goes to a new folder and is committed by a numbered manifest listing the table's data folders::

    <table>/data/<write id>/[utc_day=<date>/]part-*.parquet
    <table>/versions/<number>.json

A job that fails mid-write leaves the previous version intact. Earlier versions stay readable, and
nothing is ever deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dockcast.functions.clock import DAY, is_on_dates, utc_date
from dockcast.operators.changes import upserted
from dockcast.sources import files

_ADOPTED, _COMPACTED = "adopted", "compacted"
_DAY_PARTITION_COLUMN = "utc_day"
# Writes spanning more days are shuffled by day first, to avoid one small file per task in each partition.
_MAX_DAYS_WITHOUT_SHUFFLE = 3


def get_distinct_dates(df: DataFrame, time_column: str = "ts") -> list[date]:
    """Return the sorted distinct UTC dates in ``df``. Only one row per date is collected to the driver."""
    return sorted(
        row[0] for row in df.select(utc_date(time_column)).dropna().distinct().collect()
    )


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    Attributes:
        version: The version number; 0 before the first write.
        schema: The table schema as a DDL string.
        folders: Parquet data folders, keyed by write label.
        days: Daily partitions that override ``folders``, keyed by ISO date; None for a truncated partition.
    """

    version: int
    schema: str | None
    folders: dict[str, str] = field(default_factory=dict)
    days: dict[str, str | None] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """Base class for :class:`Table` and :class:`DailyTable`.

    Args:
        spark: The session used to read the table.
        path: The table's root folder.
        schema: The table schema as a DDL string. If set, a missing table reads as empty and writes
            are cast to it. Otherwise, the table takes the schema of the latest write.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist."""
        names = files.list_names(self.spark, f"{self.path}/versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest). Later writes do not affect the result."""
        manifest = self._load(version)
        return self._scan(manifest.schema, manifest.folders.values())

    def as_sql(self) -> str:
        """A query of the current version that any Spark session can run, without this library."""
        manifest = self._load()
        # Daily partitions override the rows for the same days in the other folders.
        scans = [
            (folder, self._outside(manifest.days))
            for folder in manifest.folders.values()
        ]
        scans += [(folder, "true") for folder in manifest.days.values() if folder]
        selects = []
        for folder, condition in scans or [(None, "false")]:
            stored_columns = self.spark.read.parquet(folder).columns if folder else []
            columns = ", ".join(
                (
                    f"`{name}`"
                    if name in stored_columns
                    else f"CAST(NULL AS {sql_type}) AS `{name}`"
                )
                for name, sql_type in self._scan(manifest.schema, []).dtypes
            )
            source = f"parquet.`{folder.replace('`', '``')}`" if folder else "range(0)"
            selects.append(f"SELECT {columns} FROM {source} WHERE {condition}")
        return " UNION ALL ".join(selects)

    def unused_folders(self, kept_versions: int = 2) -> list[str]:
        """List the table's own data folders that no retained version references. Do not call during a write."""
        if kept_versions < 1:
            raise ValueError("The current version must be kept")
        manifests = [
            self._load(version)
            for version in range(self.version(), 0, -1)[:kept_versions]
        ]
        referenced = {
            folder for manifest in manifests for folder in manifest.folders.values()
        }
        referenced |= {
            folder.rpartition("/")[0]
            for manifest in manifests
            for folder in manifest.days.values()
            if folder
        }
        data_dir = files.absolute_uri(self.spark, f"{self.path}/data")
        return sorted(
            {f"{data_dir}/{name}" for name in files.list_names(self.spark, data_dir)}
            - referenced
        )

    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self._publish(_Manifest(1, self.schema))

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet files as the table's contents. The files are never copied or modified."""
        folder = files.absolute_uri(self.spark, parquet_path)
        schema = self.schema or self.spark.read.parquet(folder).schema.toDDL()
        self._publish(_Manifest(self.version() + 1, schema, {_ADOPTED: folder}))

    def _outside(self, days: Iterable[str]) -> str:
        """Return a SQL predicate excluding ``days``. Always true here: only :class:`DailyTable` has daily partitions."""
        return "true"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)) if self.schema else df

    def _new_folder(self) -> str:
        return files.absolute_uri(self.spark, f"{self.path}/data/{uuid4().hex}")

    def _scan(self, schema: str | None, folders: Iterable[str | None]) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        folders = [folder for folder in folders if folder]
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in StructType.fromDDL(schema)
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def _load(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if not version:
            return _Manifest(0, self.schema)
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._pointer_file(version)))
        )

    def _publish(self, manifest: _Manifest) -> None:
        files.write_text_atomically(
            self.spark,
            self._pointer_file(manifest.version),
            json.dumps(asdict(manifest)),
        )

    def _pointer_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"


class Table(VersionedTable):
    """An unpartitioned table that supports full overwrites and appends."""

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table and return the stored rows. Skip the write if ``label`` is already its only label."""
        if label and list(self._load().folders) == [label]:
            return self.read()
        return self._add(
            _Manifest(self.version(), self.schema), df, label or uuid4().hex
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. Idempotent for a given ``label``."""
        manifest = self._load()
        if label in manifest.folders:
            # A replayed micro-batch must be fully evaluated for the stream to commit its state.
            df.write.format("noop").mode("overwrite").save()
            return self._scan(manifest.schema, [manifest.folders[label]])
        return self._add(manifest, df, label or uuid4().hex)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace the rows that match on ``keys`` and insert the rest. Keys must be unique and non-null."""
        self.overwrite(upserted(self.read(), self._conform(df), keys))

    def compact(self) -> None:
        """Rewrite the appends since the last compaction as one folder of large files. No row is rewritten twice.

        For ``<stream>/<batch>`` labels, each stream's latest batch is excluded because it may be replayed.
        """
        manifest = self._load()
        latest_labels = {
            label.partition("/")[0]: label for label in manifest.folders if "/" in label
        }.values()
        retained_folders = {
            label: folder
            for label, folder in manifest.folders.items()
            if label in latest_labels or label.startswith((_ADOPTED, _COMPACTED))
        }
        folders_to_compact = [
            folder
            for label, folder in manifest.folders.items()
            if label not in retained_folders
        ]
        if len(folders_to_compact) > 1:
            df = self._scan(manifest.schema, folders_to_compact).hint("rebalance")
            self._add(
                replace(manifest, folders=retained_folders),
                df,
                f"{_COMPACTED}/{manifest.version}",
            )

    def _add(self, manifest: _Manifest, df: DataFrame, label: str) -> DataFrame:
        folder = self._new_folder()
        schema = self.schema or df.schema.toNullable().toDDL()
        with files.limit_task_size(df):
            files.write_parquet(self._conform(df), folder)
        self._publish(
            _Manifest(manifest.version + 1, schema, manifest.folders | {label: folder})
        )
        return self._scan(schema, [folder])


@dataclass(frozen=True)
class DailyTable(VersionedTable):
    """A table partitioned by day, where a merge reads and rewrites only the affected partitions.

    A schema is required. The partition key is the UTC date of ``time_column``, which must not be null.
    """

    time_column: str = "ts"

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest). Later writes do not affect the result."""
        manifest = self._load(version)
        return self._adopted_rows(manifest).unionByName(
            self._scan(manifest.schema, manifest.days.values())
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``. Other partitions are pruned without listing their files."""
        manifest = self._load()
        partitions_df = self._scan(
            manifest.schema, (manifest.days.get(day.isoformat()) for day in set(days))
        )
        if not manifest.folders:
            return partitions_df
        return (
            self._adopted_rows(manifest)
            .filter(is_on_dates(self.time_column, days))
            .unionByName(partitions_df)
        )

    def written_days(self) -> set[date]:
        """Return the days that have a non-empty partition, ignoring data registered with :meth:`adopt`."""
        return {
            date.fromisoformat(day)
            for day, folder in self._load().days.items()
            if folder
        }

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Every row must fall on one of those days."""
        if not days:
            return
        manifest = self._load()
        folder = self._new_folder()
        output_df = self._conform(df).withColumn(
            _DAY_PARTITION_COLUMN, utc_date(self.time_column)
        )
        if len(days) > _MAX_DAYS_WITHOUT_SHUFFLE:
            output_df = output_df.hint("rebalance", _DAY_PARTITION_COLUMN)
        with files.limit_task_size(output_df):
            files.write_parquet(output_df, folder, _DAY_PARTITION_COLUMN)

        partition_names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.startswith(_DAY_PARTITION_COLUMN)
        ]
        partition_paths = {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_names
        }
        replacements = {
            day.isoformat(): partition_paths.pop(day.isoformat(), None)
            for day in set(days)
        }
        if partition_paths:
            raise ValueError(
                f"Rows fall outside the days to replace, on {', '.join(sorted(partition_paths))}"
            )
        self._publish(
            replace(
                manifest,
                version=manifest.version + 1,
                days=manifest.days | replacements,
            )
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        days: Collection[date] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``.

        Unless ``days`` is given, finding those partitions takes an extra pass over ``df``.
        """
        days = get_distinct_dates(df, self.time_column) if days is None else days
        self.replace_days(merge_fn(self.read_days(days), self._conform(df)), days)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], days: Collection[date] | None = None
    ) -> None:
        """Replace the rows that match on ``keys`` and insert the rest. ``keys`` must include the time column."""
        self.merge(
            df,
            lambda existing_df, incoming_df: upserted(existing_df, incoming_df, keys),
            days,
        )

    def _outside(self, days: Iterable[str]) -> str:
        day_expr = f"string(date_from_unix_date(int(floor(unix_seconds({self.time_column}) / {DAY}))))"
        return f"NOT {day_expr} IN ({', '.join(map(repr, days))})" if days else "true"

    def _adopted_rows(self, manifest: _Manifest) -> DataFrame:
        replaced_days = [date.fromisoformat(day) for day in manifest.days]
        return self._scan(manifest.schema, manifest.folders.values()).filter(
            ~is_on_dates(self.time_column, replaced_days)
        )
