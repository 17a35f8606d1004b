"""strata: a layered (bronze, silver, gold) lakehouse for device and subscription feeds on Spark.

The package loads JSON feeds from a landing area into append-only bronze tables stamped with
lineage columns, promotes them to a fixed-column silver layer, and rebuilds gold analysis tables
from silver.  Every step is a DataFrame or Spark SQL plan; Python only wires the plans together.

Sub-packages:

* ``functions``  column expressions (event dates, normalised keys, lineage stamps)
* ``sources``    landing-area readers (decoded feeds, JSON lines, raw text validation)
* ``sinks``      schema-checked, partitioned Parquet tables
* ``operators``  DataFrame -> DataFrame building blocks (marts, ranking, dedup, sketches, ...)
* ``plans``      the layer jobs and the full and incremental pipelines
* ``streaming``  Structured Streaming versions of the loads and running aggregates
* ``jobs``       ready-made reports that read a folder of feed tables
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python helpers (pandas UDFs, grouped-map functions) to executors by value,
# so executors need pyspark and pandas but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
