"""Run one day's jobs in schedule order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dockcast.functions.clock import as_utc
from dockcast.functions.parsing import default_cutoff
from dockcast.jobs.inference import run_inference
from dockcast.jobs.ingestion import rebuild_gold
from dockcast.jobs.monitoring import run_monitoring
from dockcast.jobs.training import run_training_chain
from dockcast.sources.warehouse import Warehouse


def run_daily_cycle(
    warehouse: Warehouse, readings: DataFrame, now: datetime
) -> DataFrame:
    """Train, promote and forecast using readings that arrived before ``now``, then load the rest and run monitoring.

    All models are evaluated on the two weeks before ``now``. The jobs share state only through the warehouse.

    Returns:
        The monitoring table.
    """
    now = as_utc(now)
    rebuild_gold(warehouse, readings.filter(col("arrived_at") < lit(now)))
    run_training_chain(warehouse, train_cutoff=default_cutoff(now).isoformat(), now=now)
    run_inference(warehouse, now)
    rebuild_gold(warehouse, readings)
    return run_monitoring(warehouse)
