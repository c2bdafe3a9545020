"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from dockcast.jobs.inference import merge_backlog, run_backfill, run_inference
from dockcast.jobs.ingestion import (
    profile_fields,
    quarantine_files,
    rebuild_gold,
    run_ingestion,
)
from dockcast.jobs.monitoring import (
    monitoring_changes,
    refresh_profiles,
    run_monitoring,
)
from dockcast.jobs.publishing import refresh_catalog_tables
from dockcast.jobs.retraining import retrain_stations
from dockcast.jobs.stations import refresh_closest_stations
from dockcast.jobs.training import (
    configure_models,
    register_freshest,
    run_baseline,
    run_promotion,
    run_training,
    run_training_chain,
    run_validation,
)
from dockcast.operators.snapshots import SnapshotRules
from dockcast.plans.catalog import discover_queries
from dockcast.session import build_session
from dockcast.sources.inputs import LANDING_FORMATS, read_landing
from dockcast.sources.table import Table
from dockcast.sources.warehouse import Warehouse


def _ingest(
    warehouse: Warehouse,
    landing: str,
    checkpoints: str,
    landing_format: str,
    now: datetime | None,
    recover_late: bool,
    batch_bytes: int | None,
    **rules: bool | datetime | None,
) -> None:
    """Load new snapshot files into bronze and silver, and overwrite gold."""
    snapshot_rules = SnapshotRules(**rules)
    run_ingestion(
        warehouse,
        landing,
        checkpoints,
        landing_format,
        snapshot_rules,
        now,
        recover_late,
        batch_bytes,
    )


def _validate_landing(warehouse: Warehouse, landing: str, landing_format: str) -> None:
    """Copy invalid snapshot files to quarantine and show fields that are not in the declared schema."""
    files = read_landing(warehouse.spark, landing, landing_format)
    quarantine_files(warehouse, files).groupBy("verdict").count().show()
    profile_fields(warehouse, files).filter("NOT declared").show(truncate=False)


def _attach_parquet(warehouse: Warehouse, table: str, path: str) -> None:
    """Register existing Parquet files as a table's data without copying or modifying them."""
    warehouse.table(table).adopt(path)


def _rebuild_gold(warehouse: Warehouse) -> None:
    """Overwrite gold from the station_readings table."""
    rebuild_gold(warehouse, warehouse.read("station_readings"))


def _refresh_closest_stations(warehouse: Warehouse) -> None:
    """Overwrite closest_stations from the latest positions in silver."""
    refresh_closest_stations(warehouse, warehouse.read("silver"))


def _merge_backlog(warehouse: Warehouse) -> None:
    """Merge the prediction_batches table into predictions and show the rejected batches."""
    merge_backlog(warehouse, warehouse.read("prediction_batches")).show()


def _refresh_profiles(warehouse: Warehouse) -> None:
    """Refresh the profile and drift tables from the monitoring table."""
    refresh_profiles(warehouse, warehouse.read("monitoring"))


def _show_changes(warehouse: Warehouse, since: int | None, rows: int) -> None:
    """Show the change feed of the monitoring table."""
    monitoring_changes(warehouse, since).show(rows, truncate=False)


def _compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small directories created by appends to a table."""
    target_table = warehouse.table(table)
    if not isinstance(target_table, Table):
        raise ValueError(f"{table} is kept by day, and needs no compaction")
    target_table.compact()


def _list_unused_folders(warehouse: Warehouse, table: str, kept_versions: int) -> None:
    """List directories referenced only by old table versions, for manual cleanup."""
    for folder in warehouse.table(table).unused_folders(kept_versions):
        print(folder)


def _run_sql(warehouse: Warehouse, statement: str, rows: int) -> None:
    """Run a Spark SQL statement against the warehouse tables and show the result."""
    warehouse.create_temp_views()
    warehouse.spark.sql(statement).show(rows, truncate=False)


def _publish_catalog_tables(
    spark: SparkSession, readings: str, predictions: str, **options: str | int | None
) -> None:
    """Publish gold, predictions and monitoring to the Spark catalog and list the directories of expired versions."""
    report = refresh_catalog_tables(
        spark.read.parquet(readings), spark.read.parquet(predictions), **options
    )
    for folder in report.expired_folders:
        print(folder)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, rows: int
) -> None:
    """Run a predefined query against a directory of Parquet tables."""
    result = discover_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


def _list_queries() -> None:
    """List the predefined queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:<29}{_get_docstring_summary(query)}")


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


_FLAG = {"action": "store_true"}
_ARGUMENTS = {
    "--catalog": {"required": True, "help": "folder that holds the deployments"},
    "--schema": {"required": True, "help": "name of the deployment"},
    "--publish-as": {
        "help": "afterwards, make all tables views in this database of Spark's catalog"
    },
    "--landing": {"required": True, "help": "folder in which snapshots arrive"},
    "--landing-format": {
        "choices": LANDING_FORMATS,
        "default": "json",
        "help": "single files, or a table of them",
    },
    "--checkpoints": {"required": True, "help": "folder for the streams' checkpoints"},
    "--fail-on-invalid-name": _FLAG
    | {"help": "stop at a file whose name gives no time"},
    "--time-from-prefix": _FLAG
    | {"help": "read the time from a name's first 19 characters"},
    "--exclude-loose-bikes": _FLAG
    | {"help": "drop the places that are, or may be, loose bikes"},
    "--recover-late": _FLAG
    | {"help": "also add the buckets that were dropped as late; reads all of bronze"},
    "--batch-bytes": {
        "type": int,
        "help": "save bronze's progress after every so many bytes of files",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "ignore snapshots taken before this time",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's clock (default: the present)",
    },
    "--station-id": {"type": int, "help": "work on this station's model only"},
    "--stations": {
        "type": int,
        "nargs": "+",
        "help": "the stations to retrain (default: those marked for it)",
    },
    "--evaluation-end": {
        "type": datetime.fromisoformat,
        "help": "ignore observations after this time",
    },
    "--train-cutoff": {
        "help": "end of the training period (default: each model's own)"
    },
    "--force-retrain": _FLAG
    | {"default": None, "help": "retrain baselines that exist"},
    "--target": {"help": "deployment target, such as prod or dev"},
    "--force-promotion": {
        "help": "'true' promotes every Challenger (default: each model's own)"
    },
    "--since": {
        "type": int,
        "help": "the version to compare with (default: the one before)",
    },
    "--kept-versions": {
        "type": int,
        "default": 2,
        "help": "how many of the latest versions stay readable",
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--readings": {"required": True, "help": "Parquet table of flat readings"},
    "--predictions": {"required": True, "help": "Parquet table of predictions"},
    "--location": {
        "help": "folder for a new schema's files (default: the catalog's own)"
    },
    "catalog": {"help": "name of a Spark catalog, such as spark_catalog"},
    "schema": {"help": "name of a schema in it"},
    "table": {"help": "name of the table"},
    "path": {"help": "Parquet file or folder"},
    "statement": {"help": "the SQL text"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a name that the command queries lists",
    },
    "data_dir": {"help": "folder with one <table>.parquet per input table"},
}

_LANDING_ARGS = ["--landing", "--landing-format"]
_RULE_ARGS = [
    "--fail-on-invalid-name",
    "--time-from-prefix",
    "--exclude-loose-bikes",
    "--start",
]
_TRAINING_ARGS = ["--train-cutoff", "--evaluation-end", "--station-id", "--now"]
# Maps each warehouse subcommand to its handler and the arguments forwarded to it.
_JOBS: dict[str, tuple[Callable[..., object], list[str]]] = {
    "ingest": (
        _ingest,
        [
            *_LANDING_ARGS,
            "--checkpoints",
            *_RULE_ARGS,
            "--now",
            "--recover-late",
            "--batch-bytes",
        ],
    ),
    "check-landing": (_validate_landing, _LANDING_ARGS),
    "attach": (_attach_parquet, ["table", "path"]),
    "rebuild-gold": (_rebuild_gold, []),
    "closest-stations": (_refresh_closest_stations, []),
    "configure": (configure_models, ["--target", "--station-id"]),
    "training-chain": (
        run_training_chain,
        [*_TRAINING_ARGS, "--force-retrain", "--target", "--force-promotion"],
    ),
    "baseline": (run_baseline, [*_TRAINING_ARGS, "--force-retrain"]),
    "train": (run_training, _TRAINING_ARGS),
    "promote": (run_promotion, ["--target", "--station-id"]),
    "validate": (run_validation, ["--force-promotion", "--station-id"]),
    "retrain": (
        retrain_stations,
        ["--stations", "--train-cutoff", "--evaluation-end", "--now"],
    ),
    "register-freshest": (register_freshest, []),
    "infer": (run_inference, ["--now"]),
    "backfill": (run_backfill, []),
    "merge-backlog": (_merge_backlog, []),
    "monitor": (run_monitoring, []),
    "profile": (_refresh_profiles, []),
    "changes": (_show_changes, ["--since", "--rows"]),
    "compact": (_compact, ["table"]),
    "unused-folders": (_list_unused_folders, ["table", "--kept-versions"]),
    "sql": (_run_sql, ["statement", "--rows"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="dockcast", description="Ingest, forecast and monitor bike-share feeds."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit points",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    common_args = ["--catalog", "--schema", "--publish-as"]
    commands = {
        name: (handler, [*common_args, *arguments])
        for name, (handler, arguments) in _JOBS.items()
    }
    publishing_args = [
        "catalog",
        "schema",
        "--readings",
        "--predictions",
        "--kept-versions",
        "--location",
    ]
    commands["catalog-tables"] = (_publish_catalog_tables, publishing_args)
    commands["query"] = (_run_query, ["name", "data_dir", "--output", "--rows"])
    commands["queries"] = (_list_queries, [])
    for name, (handler, arguments) in commands.items():
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Job exceptions propagate so the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)

    handler = options.pop("run")
    local_cores = options.pop("local_cores")
    if handler is _list_queries:
        handler()
        return
    spark = SparkSession.getActiveSession() or build_session(local_cores)
    if handler in (_run_query, _publish_catalog_tables):
        handler(spark, **options)
        return
    warehouse = Warehouse(spark, options.pop("catalog"), options.pop("schema"))
    database = options.pop("publish_as")
    handler(warehouse, **options)
    if database:
        warehouse.publish(database)
