"""fleetscope: fleet-telemetry analytics on Spark DataFrames and Structured Streaming.

The package scores assets, ranks delay reasons, labels coordinates with place names through a
distributed gazetteer join, raises per-asset traffic alerts and reports windowed waiting times,
over stored tables and over streams alike. Every operator is a function from DataFrames to a
DataFrame; none creates a session or collects rows to the driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own Python (UDFs and grouped-map functions) with the task closures, so
# executors need nothing installed beyond PySpark itself.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
