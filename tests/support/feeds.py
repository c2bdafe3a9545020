"""Simulate a feed that writes JSON snapshots to a landing directory."""

import json
import os
import time
from pathlib import Path


def make_snapshot_json(*places: dict) -> str:
    """Return the JSON for a snapshot with one city."""
    return json.dumps(
        {"countries": [{"cities": [{"name": "Testville", "places": places}]}]}, indent=1
    )


def make_station(station_id: int, bikes: object, **fields: object) -> dict:
    """Build a ``places`` entry that represents a station."""
    return {"number": station_id, "bikes": bikes, "spot": True, "bike": False} | fields


def write_landing_file(landing_dir: Path, filename: str, body: str) -> None:
    """Write a landing file with a later modification time than all previously written files."""
    path = landing_dir / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    mtime = time.time() + len(list(landing_dir.rglob("*")))
    os.utime(path, (mtime, mtime))
