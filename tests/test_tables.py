"""Tests for versioned tables, the warehouse and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from dockcast.operators.changes import compute_change_feed
from dockcast.sources.files import write_text_atomically, read_text
from dockcast.sources.scratch import materialize, materialized, create_scratch_folder
from dockcast.sources.table import DailyTable, Table
from dockcast.sources.warehouse import Warehouse
from tests.support.rows import (
    GOLD_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)

ID_VALUE_SCHEMA = "id bigint, value bigint"
MONDAY = parse_utc("2025-05-05 23:50")
TUESDAY = parse_utc("2025-05-06")
WEDNESDAY = parse_utc("2025-05-07")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), ID_VALUE_SCHEMA)


@pytest.fixture
def daily(spark, tmp_path) -> DailyTable:
    make_dataframe(
        GOLD_SCHEMA, [(1, MONDAY, 1), (1, TUESDAY, 2), (2, TUESDAY, 3)]
    ).write.parquet(str(tmp_path / "existing"))
    daily_table = DailyTable(spark, str(tmp_path / "daily"), GOLD_SCHEMA)
    daily_table.adopt(str(tmp_path / "existing"))
    return daily_table


def test_missing_table_reads_as_empty_only_with_schema(spark, table):
    assert (table.version(), table.read().columns, table.read().count()) == (
        0,
        ["id", "value"],
        0,
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_upsert_updates_and_inserts_rows_and_retains_earlier_versions(table):
    table.overwrite(make_dataframe(ID_VALUE_SCHEMA, [(1, 10), (2, 20)]))
    table.create_if_missing()
    table.upsert(make_dataframe(ID_VALUE_SCHEMA, [(2, None), (3, 30)]), ["id"])
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, None), (3, 30)]
    assert collect_sorted_rows(table.read(version=1)) == [(1, 10), (2, 20)]


def test_failed_write_leaves_table_unchanged(table):
    table.overwrite(make_dataframe(ID_VALUE_SCHEMA, [(1, 10), (2, 0)]))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("value", (100 / col("value")).cast("long"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 0)]


def test_append_is_idempotent_per_label(table):
    for label in ("first", "second", "first"):
        table.append(make_dataframe(ID_VALUE_SCHEMA, [(1, 10)]), label)
    assert table.read().count() == 2


def test_atomic_write_rejects_existing_version_file(spark, tmp_path):
    path = str(tmp_path / "00000001.json")
    write_text_atomically(spark, path, "first")
    with pytest.raises(FileExistsError):
        write_text_atomically(spark, path, "second")
    assert read_text(spark, path) == "first"


def test_upsert_rewrites_only_affected_partitions(spark, daily, tmp_path):
    daily.upsert(make_dataframe(GOLD_SCHEMA, [(1, TUESDAY, 9)]), ["station_id", "ts"])
    files_before = daily.read().inputFiles()
    daily.upsert(make_dataframe(GOLD_SCHEMA, [(1, WEDNESDAY, 8)]), ["station_id", "ts"])

    assert collect_sorted_rows(daily.read()) == [
        (1, MONDAY, 1),
        (1, TUESDAY, 9),
        (1, WEDNESDAY, 8),
        (2, TUESDAY, 3),
    ]
    assert collect_sorted_rows(
        daily.read_days([MONDAY.date(), WEDNESDAY.date()]), "bikes"
    ) == [(1,), (8,)]
    assert set(files_before) < set(daily.read().inputFiles())
    assert daily.written_days() == {TUESDAY.date(), WEDNESDAY.date()}
    assert spark.read.parquet(str(tmp_path / "existing")).count() == 3


def test_only_superseded_folders_are_unused(spark, daily):
    for day, bikes in ((MONDAY, 7), (TUESDAY, 8), (TUESDAY, 9)):
        daily.replace_days(make_dataframe(GOLD_SCHEMA, [(1, day, bikes)]), [day.date()])
    assert daily.unused_folders() == []
    assert collect_sorted_rows(
        spark.read.parquet(*daily.unused_folders(kept_versions=1)), "bikes"
    ) == [(8,)]


def test_replace_days_clears_partition_and_rejects_rows_outside_target_days(daily):
    daily.replace_days(make_dataframe(GOLD_SCHEMA, []), [TUESDAY.date()])
    with pytest.raises(ValueError, match="2025-05-07"):
        daily.replace_days(
            make_dataframe(GOLD_SCHEMA, [(1, WEDNESDAY, 8)]), [date(2025, 5, 5)]
        )
    assert collect_sorted_rows(daily.read()) == [(1, MONDAY, 1)]


@settings(max_examples=8, deadline=None, database=None)
@given(
    *[st.dictionaries(st.integers(0, 12), st.none() | st.integers(0, 1), min_size=6)]
    * 2
)
def test_change_feed_matches_diff_between_versions(old, new):
    changes = collect_sorted_rows(
        compute_change_feed(
            make_dataframe(ID_VALUE_SCHEMA, old.items()),
            make_dataframe(ID_VALUE_SCHEMA, new.items()),
            ["id"],
        )
    )
    removed = {
        (key, value)
        for key, change_type, value in changes
        if change_type in ("delete", "update_preimage")
    }
    added = {
        (key, value)
        for key, change_type, value in changes
        if change_type in ("insert", "update_postimage")
    }
    assert (removed, added) == (old.items() - new.items(), new.items() - old.items())


@pytest.mark.parametrize(("catalog", "schema"), [("", "prod"), ("/data", " ")])
def test_warehouse_rejects_blank_catalog_or_schema(spark, catalog, schema):
    with pytest.raises(ValueError, match="must not be empty"):
        Warehouse(spark, catalog, schema)


def test_tables_and_views_can_be_queried_in_sql(spark, warehouse):
    warehouse.table("stored").overwrite(make_dataframe(ID_VALUE_SCHEMA, [(1, 10)]))
    warehouse = warehouse.with_views(
        elsewhere=make_dataframe(ID_VALUE_SCHEMA, [(1, 5)])
    )
    assert warehouse.create_temp_views() == ["elsewhere", "stored"]
    assert collect_sorted_rows(
        spark.sql("SELECT s.value + e.value FROM stored s JOIN elsewhere e USING (id)")
    ) == [(15,)]
    with pytest.raises(ValueError, match="can only be read"):
        warehouse.table("elsewhere")


def test_materialize_truncates_lineage_using_shared_checkpoint_dir(spark):
    materialized_df = materialize(make_dataframe(ID_VALUE_SCHEMA, [(1, 10)]))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(1, 10)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_write_leaves_session_config_unchanged(spark, table):
    conf_before = spark.conf.getAll
    table.overwrite(make_dataframe(ID_VALUE_SCHEMA, [(1, 10)]))
    assert spark.conf.getAll == conf_before


def test_compaction_is_idempotent_and_preserves_duplicate_batch_detection(table):
    def count_data_folders() -> int:
        return len({path.rpartition("/")[0] for path in table.read().inputFiles()})

    for row_id, label in enumerate(["stream/0", "stream/1", "stream/2", None]):
        table.append(make_dataframe(ID_VALUE_SCHEMA, [(row_id, 10)]), label)
    table.compact()
    table.compact()
    table.append(make_dataframe(ID_VALUE_SCHEMA, [(2, 10)]), "stream/2")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read(4))
        == [(row_id, 10) for row_id in range(4)]
    )
    assert (
        table.version(),
        count_data_folders(),
        len(table.unused_folders(kept_versions=1)),
    ) == (5, 2, 3)


def test_as_sql_selects_current_table_contents(spark, table, daily):
    assert collect_sorted_rows(spark.sql(table.as_sql())) == []
    daily.upsert(
        make_dataframe(GOLD_SCHEMA, [(1, TUESDAY, 7), (1, WEDNESDAY, 8)]),
        ["station_id", "ts"],
    )
    assert collect_sorted_rows(spark.sql(daily.as_sql())) == [
        (1, MONDAY, 1),
        (1, TUESDAY, 7),
        (1, WEDNESDAY, 8),
        (2, TUESDAY, 3),
    ]


def test_materialized_context_cleans_up_only_its_own_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert retained_df.count() == 2
