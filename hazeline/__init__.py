"""Wildfire, smoke and air-quality data jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

from hazeline.settings import DatabaseTable, Settings
from hazeline.sinks.warehouse import Warehouse

__all__ = ["DatabaseTable", "Settings", "Warehouse"]

# Pickle the few Arrow functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
