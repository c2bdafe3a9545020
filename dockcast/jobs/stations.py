"""Job that refreshes the table of each station's nearest neighbours."""

from pyspark.sql import DataFrame

from dockcast.operators.nearest import NEIGHBOURS, nearest_stations, neighbour_lists
from dockcast.operators.stations import current_positions
from dockcast.sources.warehouse import Warehouse


def refresh_closest_stations(
    warehouse: Warehouse, readings: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Overwrite ``closest_stations`` using the latest positions in flattened readings or silver rows."""
    neighbours = nearest_stations(current_positions(readings), k)
    return warehouse.table("closest_stations").overwrite(neighbour_lists(neighbours))
