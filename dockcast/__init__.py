"""Ingestion, forecasting and monitoring of bike-share station feeds on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
