"""Tests for ingestion from real JSON files: restarts, late data, malformed files and pre-load validation."""

import json
import os
from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dockcast.jobs.ingestion import (
    merge_into_gold,
    quarantine_files,
    rebuild_gold,
    run_ingestion,
)
from dockcast.operators.landing import infer_fields
from dockcast.operators.snapshots import SnapshotRules, to_station_rows, parse_documents
from dockcast.plans.snapshots import inferred_snapshot_schema
from dockcast.sources.inputs import read_documents, read_landing
from dockcast.streaming.runner import StreamReport
from tests.support.comparing import connect_duckdb
from tests.support.crashes import crash_after
from tests.support.feeds import write_landing_file, make_snapshot_json, make_station
from tests.support.rows import (
    READINGS_SCHEMA,
    parse_utc,
    make_dataframe,
    collect_sorted_rows,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def ingest(warehouse, landing, tmp_path):
    return partial(
        run_ingestion, warehouse, str(landing), str(tmp_path / "checkpoints")
    )


def test_ingestion_loads_each_file_once_and_drops_late_rows(warehouse, landing, ingest):
    write_landing_file(
        landing,
        "north/2025-05-09T10-55-00Z.json",
        make_snapshot_json(make_station(1, 5), make_station(1, 6), {"spot": False}),
    )
    write_landing_file(
        landing,
        "south/2025-05-09T10-51-00Z.json",
        make_snapshot_json(make_station(1, 7), make_station(2, None)),
    )
    write_landing_file(
        landing, "north/latest + final.json", make_snapshot_json(make_station(3, 1))
    )
    first_report = ingest(now=parse_utc("2025-05-09 11:00"))
    assert first_report.bronze == StreamReport(
        rows_read=3, rows_written=3, rows_late=0, rows_skipped=0
    )
    assert first_report.silver == StreamReport(
        rows_read=3, rows_written=2, rows_late=0, rows_skipped=1
    )
    assert collect_sorted_rows(warehouse.read("invalid_names"), "filename") == [
        ("latest + final.json",)
    ]

    write_landing_file(
        landing,
        "north/2025-05-09T10-59-59Z.json",
        make_snapshot_json(make_station(1, 8), make_station(2, 8)),
    )
    write_landing_file(
        landing,
        "north/2025-05-09T10-29-59Z.json",
        make_snapshot_json(make_station(1, 2)),
    )
    write_landing_file(
        landing,
        "north/2025-05-09T10-30-00Z.json",
        make_snapshot_json(make_station(1, 3)),
    )
    assert ingest().silver == StreamReport(
        rows_read=3, rows_written=1, rows_late=1, rows_skipped=0
    )
    expected_gold = [
        (1, parse_utc("2025-05-09 10:30"), 3),
        (1, parse_utc("2025-05-09 10:50"), 5),
        (2, parse_utc("2025-05-09 10:50"), None),
    ]
    assert collect_sorted_rows(warehouse.read("gold")) == expected_gold

    paths_before = sorted(Path(warehouse.catalog).rglob("*"))
    assert ingest().bronze.rows_read == 0
    assert sorted(Path(warehouse.catalog).rglob("*")) == paths_before
    assert collect_sorted_rows(warehouse.read("gold")) == expected_gold
    assert warehouse.read("bronze").count() == 6

    ingest(recover_late=True)
    assert collect_sorted_rows(warehouse.read("gold")) == [
        (1, parse_utc("2025-05-09 10:20"), 2),
        *expected_gold,
    ]


def test_buckets_older_than_watermark_are_evicted_from_state(
    spark, landing, ingest, tmp_path
):
    for minute in ("00", "20", "30", "50"):
        write_landing_file(
            landing,
            f"2025-05-09T10-{minute}-00Z.json",
            make_snapshot_json(make_station(1, 5)),
        )
    assert ingest().silver.rows_written == 4
    assert (
        spark.read.format("statestore")
        .load(str(tmp_path / "checkpoints/silver"))
        .count()
        == 2
    )


def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    warehouse, landing, ingest
):
    write_landing_file(
        landing, "2025-05-09T10-00-00Z.json", make_snapshot_json(make_station(1, 5))
    )
    with crash_after("append", table_name="silver"):
        ingest()
    write_landing_file(
        landing,
        "2025-05-09T10-05-00Z.json",
        make_snapshot_json(make_station(1, 6), make_station(2, 6)),
    )
    ingest()
    assert collect_sorted_rows(warehouse.read("gold"), "station_id", "bikes") == [
        (1, 5),
        (2, 6),
    ]


@pytest.mark.parametrize("table_name", ["invalid_names", "silver"])
def test_invalid_filenames_are_reported_once_after_crash(
    warehouse, landing, ingest, table_name
):
    write_landing_file(landing, "latest.json", make_snapshot_json(make_station(2, 5)))
    with crash_after("append", table_name=table_name):
        ingest()
    assert collect_sorted_rows(warehouse.read("invalid_names"), "filename") == [
        ("latest.json",)
    ]
    write_landing_file(landing, "other.json", make_snapshot_json(make_station(2, 5)))
    ingest()
    assert collect_sorted_rows(warehouse.read("invalid_names"), "filename") == [
        ("latest.json",),
        ("other.json",),
    ]


def test_empty_files_are_reported_once(warehouse, landing, ingest):
    write_landing_file(
        landing,
        "north side/2025-05-09T10-00-00Z.json",
        make_snapshot_json(make_station(1, 5)),
    )
    write_landing_file(landing, "north side/2025-05-09T10-10-00Z.json", "")
    assert ingest().bronze == StreamReport(
        rows_read=1, rows_written=1, rows_late=0, rows_skipped=1
    )
    assert ingest().bronze.rows_skipped == 0
    ((feed_id,),) = collect_sorted_rows(warehouse.read("bronze"), "feed_id")
    assert collect_sorted_rows(
        warehouse.read("empty_files"), "feed_id", "filename"
    ) == [(feed_id, "2025-05-09T10-10-00Z.json")]


def test_files_with_same_modification_time_get_distinct_ids(spark, landing):
    landing.mkdir()
    for i in range(5000):
        (landing / f"{i}.json").write_text("{}")
        os.utime(landing / f"{i}.json", (1e9, 1e9))
    assert (
        read_landing(spark, str(landing)).select("file_id").distinct().count() == 5000
    )


def test_bronze_loads_backlog_in_micro_batches_without_causing_late_rows(
    warehouse, landing, ingest, tmp_path
):
    for hour in (12, 10, 11):
        write_landing_file(
            landing,
            f"2025-05-09T{hour}-00-00Z.json",
            make_snapshot_json(make_station(1, hour)),
        )
    assert ingest(batch_bytes=1).silver == StreamReport(
        rows_read=3, rows_written=3, rows_late=0, rows_skipped=0
    )
    assert len(list((tmp_path / "checkpoints/bronze/commits").glob("[0-9]"))) == 3


def test_strict_mode_fails_on_invalid_filename_and_lenient_mode_resumes(
    warehouse, landing, ingest
):
    write_landing_file(
        landing, "2025-05-09T10-00-00Z.json", make_snapshot_json(make_station(1, 5))
    )
    write_landing_file(landing, "latest.json", make_snapshot_json(make_station(2, 5)))
    with pytest.raises(
        StreamingQueryException, match="Invalid snapshot file name: latest.json"
    ):
        ingest(rules=SnapshotRules(fail_on_invalid_name=True))
    assert not warehouse.has("gold")
    ingest()
    assert collect_sorted_rows(warehouse.read("gold"), "station_id") == [(1,)]


@pytest.mark.parametrize(
    ("source", "checkpoints"), [("", "checkpoints"), ("landing", " ")]
)
def test_blank_paths_are_rejected(warehouse, source, checkpoints):
    with pytest.raises(ValueError, match="must not be empty"):
        run_ingestion(warehouse, source, checkpoints)


def test_readable_requires_exactly_one_complete_json_object():
    # The malformed bodies are synthetic test data.
    valid_json = make_snapshot_json(make_station(1, 5))
    malformed_bodies = [
        None,
        "",
        '""',
        "[]",
        f"[{valid_json}]",
        valid_json + valid_json,
        f"{valid_json},",
        '{"a": tru, "b": 1}',
        '{"a": NaN}',
    ]
    malformed_bodies += [valid_json[:length] for length in range(1, len(valid_json))]
    malformed_bodies += [
        valid_json + suffix
        for suffix in (
            '],"x":[1',
            '],"end":true}<html>',
            '],"items":[{},{}',
            ',{"mark":""}]}',
            "]}",
        )
    ]
    readable_bodies = [
        "{}",
        '{"mark": [1]}',
        f"\n {valid_json}\n",
        '{"error": "busy", "end": false}',
        '{"countries": 3}',
    ]
    documents = parse_documents(
        make_dataframe(
            "body string", [(body,) for body in malformed_bodies + readable_bodies]
        )
    )
    assert collect_sorted_rows(documents.filter("readable"), "body") == [
        (body,) for body in sorted(readable_bodies)
    ]
    assert documents.filter("countries IS NOT NULL").count() == 1


def test_type_mismatch_nulls_only_the_invalid_value():
    documents = parse_documents(
        make_dataframe(
            "body string",
            [(make_snapshot_json(make_station(1, "many"), make_station(2, 5)),)],
        )
    )
    assert collect_sorted_rows(
        documents.selectExpr("countries[0].cities[0].places.bikes")
    ) == [([None, 5],)]


def test_documents_can_be_queried_with_inferred_schema(spark, landing):
    station = make_station(
        1, 5, name="05 Park", lat=47.5, lng=19.0, maintenance=False, chargers=2
    )
    write_landing_file(
        landing, "2025-05-09T10-01-02Z.json", make_snapshot_json(station)
    )
    documents = read_documents(spark, str(landing))
    assert collect_sorted_rows(
        documents.selectExpr("countries[0].cities[0].places.chargers")
    ) == [([2],)]
    flattened_df = to_station_rows(documents).drop(
        "modified_at", "snapshot_id", "position", "ingestion_time"
    )
    assert collect_sorted_rows(flattened_df) == [
        (parse_utc("2025-05-09 10:01:02"), 1, 5, False, "05 Park", 47.5, 19.0)
    ]


def test_invalid_files_are_quarantined_with_raw_body(spark, warehouse, landing):
    bodies = {
        "2025-05-09T10-00-00Z.json": make_snapshot_json(make_station(1, 5)),
        "2025-05-09T10-10-00Z.json": make_snapshot_json(),
        "2025-05-09T10-20-00Z.json": "<p>A made-up error page</p>",
    }
    for filename, body in bodies.items():
        write_landing_file(landing, filename, body)
    quarantine_files(warehouse, read_landing(spark, str(landing)))
    expected = [
        ("no_stations", make_snapshot_json()),
        ("unreadable", "<p>A made-up error page</p>"),
    ]
    assert (
        collect_sorted_rows(warehouse.read("quarantine"), "verdict", "body") == expected
    )


def test_rebuild_overwrites_existing_gold(warehouse):
    rebuild_gold(
        warehouse, make_dataframe(READINGS_SCHEMA, [(1, 1, parse_utc("2025-05-01"), 1)])
    )
    rebuild_gold(
        warehouse, make_dataframe(READINGS_SCHEMA, [(2, 2, parse_utc("2025-05-02"), 2)])
    )
    assert collect_sorted_rows(warehouse.read("gold")) == [
        (2, parse_utc("2025-05-02"), 2)
    ]


def test_merge_into_gold_is_idempotent(warehouse):
    noon = parse_utc("2025-05-01 12:00")
    loads = [
        [(5, 1, noon, 50), (6, None, noon, 60)],
        [(4, 1, noon, None), (7, None, noon, 70)],
    ]
    for load_number, load in enumerate([*loads, *loads], start=1):
        merge_into_gold(warehouse, make_dataframe(READINGS_SCHEMA, load), load_number)
    assert collect_sorted_rows(
        warehouse.read("merged_gold"), "station_id", "bikes", "load_number"
    ) == [(1, None, 2), (None, 60, 1)]


def iter_json_scalars(value, path):
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_json_scalars(member, [*path, key])
    elif isinstance(value, list):
        for item in value:
            yield from iter_json_scalars(item, path)
    elif value is not None:
        yield ".".join(path), value


def infer_scalar_type(values) -> str:
    if all(type(value) is bool for value in values):
        return "boolean"
    if all(type(value) is int and -(2**63) <= value < 2**63 for value in values):
        return "bigint"
    return (
        "double" if all(type(value) in (int, float) for value in values) else "string"
    )


def test_inferred_schema_matches_python_reference(spark, data_dir):
    values_by_path = defaultdict(list)
    file_ids_by_path = defaultdict(set)
    json_objects_sql = "SELECT file_id, body FROM landing_files WHERE json_valid(body) AND regexp_matches(body, '^\\s*[{]')"
    for file_id, body in connect_duckdb(data_dir).sql(json_objects_sql).fetchall():
        for path, value in iter_json_scalars(json.loads(body), []):
            values_by_path[path].append(value)
            file_ids_by_path[path].add(file_id)

    fields = collect_sorted_rows(inferred_snapshot_schema(spark, data_dir))
    assert [field[:3] for field in fields] == sorted(
        (path, infer_scalar_type(values_by_path[path]), len(file_ids_by_path[path]))
        for path in values_by_path
    )
    declared_paths = {path for path, *_, is_declared in fields if is_declared}
    assert (
        {
            "countries.cities.places.bike_numbers",
            "countries.cities.places.bike_list.state",
        }
        < declared_paths
        < set(values_by_path)
    )


def test_schema_inference_has_no_depth_limit_and_distinguishes_numeric_types():
    bodies = [
        '{"a": 1, "b": 1.0, "c": 9223372036854775807, "d": 9223372036854775808, "e": [[], {}, null], "f": 1, "f": 2}',
        '{"a": [true, {"": 1e400}], "c": ' + "[" * 30 + "2" + "]" * 30 + "}",
        '{"n": ' * 25 + "2.0" + "}" * 25,
        '{"unreadable": 1} and more',
    ]
    assert collect_sorted_rows(
        infer_fields(
            make_dataframe("file_id bigint, body string", enumerate(bodies))
        ).drop("declared")
    ) == [
        ("a", "string", 2),
        ("a.", "double", 1),
        ("b", "double", 1),
        ("c", "bigint", 2),
        ("d", "double", 1),
        ("f", "bigint", 1),
        (".".join("n" * 25), "double", 1),
    ]
