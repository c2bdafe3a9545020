"""Generate small synthetic input tables that cover the edge cases allowed in the inputs.

Timestamps cluster around the jobs' midnight and noon boundaries, values have low cardinality to force
ties, and nullable columns are often null. The data is skewed: one station sends a third of the readings.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.rows import make_arrow_table, parse_utc, make_leaf, make_stump

_BUCKET_INTERVAL = timedelta(minutes=10)
_HUB_STATION_ID = 1
_STATION_POSITIONS = {
    _HUB_STATION_ID: (47.5, 19.05),
    2: (47.5, 19.05),
    3: (47.5, 19.053),
    4: (47.5, 19.047),
    5: (47.503, 19.05),
    0: (0.0, 0.0),
    -7: (-16.8, 179.9995),
    8: (-16.8, -179.9995),
    2**40: (90.0, 12.0),
    10: (123.0, 19.0),
}
_STATION_NAMES = [
    "05 Park",
    "05 park",
    " 7 Gate",
    "7 Gate",
    "+3x",
    "-1",
    "\t9",
    "٣٣ Souk",
    "1",
    "",
    "Árpád",
    "1.5 Pier",
]
_CUTOFFS = [
    *(
        "",
        "2025",
        "2025-04-20",
        "2025-04-20T00:00.000",
        "2025-04-20 00:10:00",
        "2025-04-20T02:00+02:00",
    ),
    *(
        "2025-04-19T23:59:59.999999Z",
        "2025-02-30",
        " 2025-04-20",
        "2020-01-01",
        "2030-01-01",
        "2025-04-20T24:00",
    ),
]
_VALID_FORESTS = [
    [],
    [make_stump("hour", 12, -1.5, 2.25), make_stump("is_holiday", 0.5, 0.0, 4.0)],
    [
        make_stump("minute", 20, 1.0, -1.0),
        [make_leaf(0.5)],
        make_stump("day_of_week", 5, 0.25, 3.0),
    ],
    [make_stump("month", 12, 1.0, None)],
]
_MALFORMED_FORESTS = [
    None,
    [None],
    [[]],
    [make_stump("wind", 1, 1.0, 2.0)],
    [make_stump("month", 5, 1.0, 2.0)[:2]],
]
_INVALID_FILE_NAMES = [
    *(
        "latest.json",
        "",
        "2025-02-30T10-00-00Z.json",
        "2025-05-09T24-00-00Z.json",
        "2025-05-09T23-50-00z.json",
    ),
    *(
        "2025-05-09T23-50-00Z.json\n",
        "2025-05-09T23-50:00Z.json",
        "2025-05-09T23-40-00Z (1).json",
    ),
]
# Deliberately corrupted and empty file bodies.
_INVALID_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    "[{}]",
    "{} {}",
    "{},{}",
    "{'a': 1}",
    "<p>503</p>",
    "{}",
    '{"error": 1}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write one Parquet file per input table."""
    rng = _EdgeCaseRandom(seed)
    landing, bronze = _generate_snapshots(rng)
    tables = {
        "landing_files": landing,
        "bronze_snapshots": bronze,
        "station_readings": _generate_readings(rng),
    }
    tables |= _generate_prediction_tables(rng) | _generate_registry_tables(rng)
    tables["public_holidays"] = [
        *[(date(2025, 5, 1), "HU", "Labour Day")] * 2,
        (date(2025, 4, 18), "HU", None),
        (date(2025, 5, 2), "HU", "Bridge day"),
        (date(2025, 4, 25), "IT", "Liberation Day"),
        (date(2025, 4, 26), "hu", "Misspelt country"),
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


class _EdgeCaseRandom(Random):
    def maybe[T](self, value: T, null_rate: float = 0.1) -> T | None:
        return None if self.random() < null_rate else value

    def mostly[T](
        self, default: T, edge_cases: list[T], edge_case_rate: float = 0.1
    ) -> T:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default


def _generate_boundary_buckets(first_day: str, n_days: int) -> list[datetime]:
    boundaries = [
        parse_utc(first_day) + timedelta(hours=12 * i) for i in range(2 * n_days)
    ]
    return [
        boundary + offset * _BUCKET_INTERVAL
        for boundary in boundaries
        for offset in (-6, -2, -1, 0, 1, 4)
    ]


def _generate_readings(rng: _EdgeCaseRandom) -> list[tuple]:
    offsets = [
        timedelta(0),
        timedelta(seconds=90),
        _BUCKET_INTERVAL - timedelta(microseconds=1),
    ]
    delays = [timedelta(minutes=minutes) for minutes in (20, 30, 31, 60, 3000)]
    events = [(5, parse_utc("1969-12-31 23:55")), (5, parse_utc("1970-01-01"))]
    for bucket in _generate_boundary_buckets("2025-04-03", 35):
        stations = [_HUB_STATION_ID] * 4 + rng.sample([*_STATION_POSITIONS, None], 8)
        events += [(station, bucket + rng.choice(offsets)) for station in stations]

    rows = []
    arrivals = [
        (ts + rng.mostly(timedelta(0), delays), station, ts) for station, ts in events
    ]
    for i, (arrived_at, station, ts) in enumerate(
        sorted(arrivals, key=lambda arrival: arrival[0])
    ):
        lat, lng = rng.mostly(
            _STATION_POSITIONS.get(station, (1.0, 1.0)),
            [(0.0, 0.0), (47.6, 181.0)],
            0.005,
        )
        bikes = (
            4
            if station == 4
            else rng.mostly(ts.hour // 6 + rng.randrange(2), [0, -1, 255])
        )
        name = rng.mostly(
            _STATION_NAMES[((station or 0) + ts.month) % len(_STATION_NAMES)],
            _STATION_NAMES,
            0.005,
        )
        values = [
            rng.maybe(value, 0.04)
            for value in (ts, bikes, rng.random() < 0.2, name, lat, lng)
        ]
        rows += [
            (3 * i - 50, station, *values, rng.randrange(3), arrived_at)
        ] * rng.mostly(1, [2, 3])
    return rows


def _generate_prediction_tables(rng: _EdgeCaseRandom) -> dict[str, list[tuple]]:
    def make_prediction(ts: datetime) -> tuple:
        scored_at = ts - timedelta(minutes=rng.choice([-3, 0, 59, 60, 600]))
        return (
            rng.maybe(rng.choice([-0.5, 0.0, 1.0, 2.5, 4.0])),
            rng.choice(["9", "10"]),
            scored_at,
        )

    keys = [
        (station, ts)
        for station in (_HUB_STATION_ID, 2, 4, -7, 99)
        for ts in _generate_boundary_buckets("2025-04-26", 14)
    ]
    stored_rows = [
        (station, ts, *make_prediction(ts))
        for station, ts in keys
        if ts.day != 30 and rng.random() < 0.9
    ]
    batch_rows = []
    for batch_id in range(24):
        station = rng.choice([_HUB_STATION_ID, 2, 3])
        rows = [
            (batch_id, station, ts, *make_prediction(ts))
            for ts in rng.sample(_generate_boundary_buckets("2025-05-06", 3), 12)
        ]
        first_ts = rows[0][2]
        invalid_rows = [
            (batch_id, station, first_ts, 77.0, None, rows[0][5]),
            (batch_id, None, first_ts, *make_prediction(first_ts)),
            (batch_id, station, None, *make_prediction(first_ts)),
            (batch_id, station, parse_utc("2025-05-05"), 1.0, None, None),
        ]
        batch_rows += [*rows, rng.mostly(rows[0], invalid_rows, 0.5)]
    return {"stored_predictions": stored_rows, "prediction_batches": batch_rows}


def _generate_registry_tables(rng: _EdgeCaseRandom) -> dict[str, list[tuple]]:
    configs = []
    runs = []
    versions = []
    aliases = []
    tags = []
    for i, station in enumerate([*_STATION_POSITIONS, *range(100, 130)]):
        model_name = f"model {station}"
        if station not in (8, 129):
            target = rng.choice(["prod", "dev", "dev_2", "Dev", " dev"])
            force_flag = rng.choice(["TRUE", " true", "no"])
            cutoff = _CUTOFFS[i % len(_CUTOFFS)]
            configs.append(
                (
                    station,
                    model_name,
                    target,
                    *map(rng.maybe, (force_flag, rng.random() < 0.5, cutoff)),
                )
            )
        run_ids = [f"{rng.getrandbits(48):x}" for _ in range(rng.mostly(6, [0, 1]))]
        for run_id in run_ids:
            type_and_status = rng.maybe(rng.choice(["dummy", "boosted"])), rng.mostly(
                "FINISHED", ["FAILED", "RUNNING"]
            )
            started_at = parse_utc(f"2025-05-0{rng.randint(1, 3)}")
            runs.append(
                (
                    run_id,
                    model_name,
                    station,
                    *type_and_status,
                    started_at,
                    1.0,
                    rng.maybe(rng.choice([0.5, 1.0, 1.5])),
                )
            )
        for version in rng.sample(
            ["1", "2", "9", "10", "999999999"], rng.mostly(5, [0, 2], 0.2)
        ):
            trees = rng.mostly(rng.choice(_VALID_FORESTS), _MALFORMED_FORESTS, 0.25)
            run_id = rng.maybe(rng.choice([*run_ids, "lost"]))
            versions.append(
                (
                    model_name,
                    version,
                    run_id,
                    parse_utc("2025-05-04"),
                    rng.maybe(2.0, 0.05),
                    trees,
                )
            )
            for key in rng.sample(
                ["type", "can_predict", "metric_mae_passed", "note"], 2
            ):
                tags.append(
                    (model_name, version, key, rng.maybe(rng.choice(["True", "False"])))
                )
        for alias in rng.sample(
            ["Baseline", "Challenger", "Champion", "champion"],
            rng.mostly(4, [1, 3], 0.4),
        ):
            aliases.append((model_name, alias, rng.choice(["1", "2", "9", "10"])))
    table_names = [
        "model_configs",
        "model_runs",
        "model_versions",
        "model_aliases",
        "version_tags",
    ]
    return dict(zip(table_names, (configs, runs, versions, aliases, tags), strict=True))


def _generate_feed_document(rng: _EdgeCaseRandom) -> dict:
    def make_nullable_array(entries: list) -> list | None:
        return rng.mostly(
            [rng.maybe(entry, 0.05) for entry in entries], [None, []], 0.06
        )

    def make_struct_with_nulls(**fields: object) -> dict:
        return {name: rng.maybe(value, 0.07) for name, value in fields.items()}

    def make_place() -> dict:
        station = rng.choice(list(_STATION_POSITIONS))
        bike_numbers = rng.choices(["11", "011", "12", "", "é3", "14", "15", "16"], k=2)
        bikes = [
            make_struct_with_nulls(
                number=n,
                bike_type=150,
                state=rng.choice("ab"),
                active=rng.random() < 0.7,
            )
            for n in bike_numbers
        ]
        return make_struct_with_nulls(
            number=station,
            name=rng.choice(_STATION_NAMES),
            lat=_STATION_POSITIONS[station][0],
            lng=_STATION_POSITIONS[station][1],
            spot=rng.random() < 0.8,
            bike=rng.random() < 0.25,
            maintenance=rng.random() < 0.2,
            bikes=rng.randrange(12),
            bike_racks=rng.choice([0, 5, 10]),
            bikes_available_to_rent=1,
            bike_numbers=make_nullable_array(bike_numbers),
            bike_list=make_nullable_array(bikes),
            Extra=rng.choice([1, 1.5, {"deep": [[True]]}]),
        )

    def make_city() -> dict:
        return make_struct_with_nulls(
            num_places=8, available_bikes=8, serial=2**63
        ) | {"places": make_nullable_array([make_place() for _ in range(8)])}

    return {
        "countries": make_nullable_array(
            [
                {"cities": make_nullable_array([make_city(), make_city()])}
                for _ in range(rng.randint(1, 2))
            ]
        )
    }


def _generate_snapshots(rng: _EdgeCaseRandom) -> tuple[list[tuple], list[tuple]]:
    landing, bronze = [], []
    boundaries = parse_utc("2025-05-09 18:00"), parse_utc("2025-05-10")
    timestamps = [
        boundary + timedelta(minutes=minutes)
        for boundary in boundaries
        for minutes in range(-60, 30, 5)
    ]
    for ts in [parse_utc("1970-01-01"), *timestamps * 4]:
        filename = rng.mostly(
            ts.strftime(rng.choice(["%FT%H-%M-%SZ.json", "%FT%TZ.json"])),
            _INVALID_FILE_NAMES,
            0.15,
        )
        document = _generate_feed_document(rng)
        feed_id = rng.randrange(2)
        text = json.dumps(
            document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        body = rng.mostly(
            text,
            [*_INVALID_BODIES, text[:-1], text[: len(text) // 2], f"{text} x"],
            0.25,
        )
        arrived_at = ts + timedelta(minutes=rng.choice([0, 1, 70]))
        for _ in range(rng.mostly(1, [2])):
            landing.append((len(landing), feed_id, filename, arrived_at, body))
            bronze.append(
                (
                    len(bronze),
                    feed_id,
                    filename,
                    arrived_at,
                    document["countries"] if body == text else None,
                )
            )
    return landing, bronze
