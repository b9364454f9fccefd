"""Forecast many daily time series in parallel and enrich them with signals from news text."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
