"""Build small DataFrames and collect results, with all timestamps in UTC."""

from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.sources.schemas import INPUT_TABLE_SCHEMAS

GOLD_SCHEMA = "station_id bigint, ts timestamp, bikes bigint"
READINGS_SCHEMA = f"reading_id bigint, {GOLD_SCHEMA}"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing dict fields with null.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame in the active session from the same arguments as ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_leaf(value: float | None) -> dict:
    """Build a leaf node of a serialized tree."""
    return {"leaf": value}


def make_stump(
    feature: str,
    threshold: float | None,
    left_value: float | None,
    right_value: float | None,
) -> list[dict]:
    """Build a serialized tree with a single split."""
    return [
        {"feature": feature, "threshold": threshold},
        make_leaf(left_value),
        make_leaf(right_value),
    ]
