"""Compare spatial searches with brute-force results on edge cases for grids and space-filling curves."""

import numpy as np
import pytest
from dockcast.operators.fleet import match_free_floating_bikes
from dockcast.operators.zones import compute_walking_zones
from dockcast.plans import snapshots, stations
from dockcast.plans.common import read_table
from dockcast.session import SHUFFLE_PARTITIONS_KEY, session_settings
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.rows import parse_utc, make_dataframe

POSITIONS_SCHEMA = "station_id bigint, lat double, lng double"

pytestmark = pytest.mark.usefixtures("many_tasks")


def drop_rounding_sensitive_points(points: np.ndarray) -> np.ndarray:
    """Drop one point of each close pair whose distance in whole metres depends on platform-specific sine rounding."""
    lat, lng = np.radians(points.T)
    cosines = np.outer(np.sin(lat), np.sin(lat)) + np.outer(
        np.cos(lat), np.cos(lat)
    ) * np.cos(lng[:, None] - lng)
    min_metres, max_metres = (
        np.floor(6_371_000 * np.arccos(np.clip(cosines + error, -1, 1)))
        for error in (4e-16, -4e-16)
    )
    return points[~np.triu((min_metres != max_metres) & (min_metres < 10)).any(axis=0)]


@pytest.fixture(scope="module")
def positions(spark):
    rng = np.random.default_rng(3)
    layouts = {
        "city": rng.normal((47.5, 19.0), 0.02, (500, 2)),
        "crowded square": rng.normal((47.5, 19.0), 0.0002, (300, 2)),
        "within a metre": rng.normal((-33.9, 151.2), 0.000002, (40, 2)),
        "one spot": np.zeros((30, 2)),
        "lattice": [
            (0.003 * row, 60 + 0.003 * column)
            for row in range(8)
            for column in range(8)
        ],
        "long road": [(10 + 0.0035 * step, -70) for step in range(600)],
        "date line": [
            (-16.8 + rng.normal(0, 0.002), side * 179.999) for side in (-1, 1) * 10
        ],
        "pole": [
            (90 - abs(rng.normal(0, 0.002)), rng.uniform(-180, 180)) for _ in range(20)
        ],
        "far apart": rng.uniform((-90, -180), (90, 180), (25, 2)),
    }
    points = drop_rounding_sensitive_points(np.concatenate(list(layouts.values())))
    return make_dataframe(
        POSITIONS_SCHEMA,
        zip(rng.permutation(len(points)) - 100, *points.T, strict=True),
    )


@pytest.fixture(scope="module")
def brute_force(positions, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    connection.register("layout", positions.toArrow())
    connection.execute(
        "CREATE OR REPLACE VIEW station_readings AS SELECT *, now() AS ts, 1 AS reading_id FROM layout"
    )
    return lambda sql: connection.sql(sql).to_arrow_table()


def test_walking_zones_match_brute_force(positions, brute_force):
    assert_same_rows(
        compute_walking_zones(positions).toArrow(),
        brute_force(stations.STATION_ZONES_SQL),
    )


def test_join_fallback_for_large_snapshots_matches_sql(spark, awkward_dir):
    matched_df = match_free_floating_bikes(
        read_table(spark, awkward_dir, "bronze_snapshots"), most_places_in_row=0
    )
    expected = connect_duckdb(awkward_dir).sql(
        snapshots.LOOSE_BIKES_NEAREST_STATION_SQL
    )
    assert_same_rows(matched_df.toArrow(), expected.to_arrow_table())


def generate_station_positions(n_stations: int, span_degrees: float):
    points = np.random.default_rng(n_stations).uniform(
        0, span_degrees, (n_stations, 2)
    ) + (47.5, 19.0)
    return make_dataframe(
        POSITIONS_SCHEMA, zip(range(n_stations), *points.T, strict=True)
    )
