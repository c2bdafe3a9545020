"""Versioned tables in the Spark catalog, which any job can read as ``catalog.schema.table`` without this library.

Each version is an external Parquet table ``<name>_v<number>``, and ``<name>`` is a view of the latest one.
A version is fully written before the view is updated, so readers never see a partial write or a stale file
listing. Concurrent writes to the same table are not supported.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources.files import limit_task_size, require_locations, write_parquet

_LABEL = "dockcast.label"
_FOLDER = "dockcast.folder"
_SHOWN = "dockcast.version"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogSchema:
    """Manage the versioned tables in one catalog schema.

    Args:
        spark: The session that reads and writes the tables.
        catalog: A catalog in that session that supports views, such as ``spark_catalog``.
        schema: The schema name.
    """

    spark: SparkSession
    catalog: str
    schema: str

    def __post_init__(self) -> None:
        require_locations(catalog=self.catalog, schema=self.schema)

    def create_if_missing(self, location: str | None = None) -> None:
        """Create the schema if it does not exist, at ``location`` or the catalog's default location."""
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._qualified()} {location_clause}"
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.table(self._qualified(name))

    def versions(self, name: str) -> list[int]:
        """Return a table's unexpired version numbers, oldest first."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._qualified()} LIKE {_quote_literal(f'{name}_v*')}"
        ).collect()
        matches = (
            re.fullmatch(
                rf"{re.escape(name)}_v([1-9]\d*)", row.tableName, re.IGNORECASE
            )
            for row in tables
        )
        # Require the label property, since an unrelated table may match the naming pattern.
        return sorted(
            int(match[1])
            for match in matches
            if match and _LABEL in self._properties(match[0])
        )

    def refresh(
        self, name: str, source: DataFrame | Callable[[], DataFrame], label: str
    ) -> bool:
        """Write ``source`` as a new version unless the latest has this ``label``. Return whether one was written.

        If planning the DataFrame requires a scan, pass a callable. It is invoked only when a version is written.
        """
        latest_version = max(self.versions(name), default=0)
        is_new = (
            not latest_version
            or self._properties(f"{name}_v{latest_version}")[_LABEL] != label
        )
        if is_new:
            latest_version += 1
            self._write(
                f"{name}_v{latest_version}",
                source() if callable(source) else source,
                label,
            )
        self._show(name, latest_version)
        return is_new

    def expire(self, name: str, versions_to_keep: int) -> list[str]:
        """Drop all but the latest ``versions_to_keep`` versions from the catalog, and return the expired folders.

        The data files remain so that running queries can finish. Deleting them is left to the storage owner.
        """
        if versions_to_keep < 1:
            raise ValueError("The current version must be kept")
        versions = self.versions(name)
        expired_tables = [
            f"{name}_v{version}" for version in versions[:-versions_to_keep]
        ]
        if expired_tables:
            # An interrupted run may have left the view pointing at an older version.
            self._show(name, versions[-1])
        folders = [self._properties(table)[_FOLDER] for table in expired_tables]
        for table in expired_tables:
            self.spark.sql(f"DROP TABLE {self._qualified(table)}")
        return folders

    def _write(self, table: str, df: DataFrame, label: str) -> None:
        schema_location = (
            self.spark.sql(f"DESCRIBE SCHEMA {self._qualified()}")
            .filter("info_name = 'Location'")
            .first()[1]
        )
        # The catalog returns a percent-encoded URI, but expects unencoded paths.
        folder = f"{unquote(schema_location)}/{table}-{uuid4().hex}"
        with limit_task_size(df):
            write_parquet(df, folder)
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"LOCATION {_quote_literal(folder)} "
            f"TBLPROPERTIES ('{_LABEL}' = {_quote_literal(label)}, '{_FOLDER}' = {_quote_literal(folder)})"
        )

    def _show(self, name: str, version: int) -> None:
        view = self._qualified(name)
        query = f"SELECT * FROM {self._qualified(f'{name}_v{version}')}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
        if self._properties(name).get(_SHOWN) != str(version):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            self.spark.sql(
                f"ALTER VIEW {view} SET TBLPROPERTIES ('{_SHOWN}' = '{version}')"
            )

    def _properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(table)}").collect()
        )

    def _qualified(self, *table: str) -> str:
        return _quote_identifier(self.catalog, self.schema, *table)
