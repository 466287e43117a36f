"""Spark pipelines for equipment ownership data, linking machines to customers and dealers."""

import sys

from pyspark import cloudpickle

from fleetdeed.registry import MasterData, Registry
from fleetdeed.settings import Settings
from fleetdeed.sources.tables import Tables

__all__ = ["MasterData", "Registry", "Settings", "Tables"]

# Pickle the package's code by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
