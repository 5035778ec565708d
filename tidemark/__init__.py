"""tidemark: event-stream analytics on Spark DataFrames.

Running and windowed aggregates, interval and window joins, lateness audits,
timer-driven alerts, control-stream gating, event-sequence detection and
delivery to external stores, written as plain DataFrame functions that work on
tables and, where Spark allows, on Structured Streaming sources.

Layout:

* ``functions``  column expressions (text forms, time buckets, line parsing)
* ``sources``    table loaders, text-line and message-queue readers
* ``operators``  the DataFrame operators themselves
* ``sinks``      writers for queues, key-value stores, search indexes, JDBC
* ``streaming``  Structured Streaming forms of the stateful operators
* ``plans``      the named jobs: each takes ``(spark, data_dir)``
"""

import sys

__version__ = "0.1.0"

# Ship this package's Python functions to executors by value, so Python
# workers need no installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
