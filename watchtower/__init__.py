"""watchtower: a Spark-native rule engine for security event data.

Detection rules (filters, sliding and batch windows, running aggregates, windowed
joins, deduplication, lookup tables, patterns and sequences) are plain DataFrame
functions built from Spark SQL expressions, so the same rule gives the same answer
over history in batch and over live data in Structured Streaming.

Subpackages
-----------
sources    reading, validating and decoding events and rule messages; sinks
functions  column-level helpers: event time, key normalisation, user functions
operators  keyed, ordered operators: windows, joins, patterns, deduplication, tables
plans      named jobs over the event tables (one function per job)
streaming  Structured Streaming forms of the jobs, with checkpoints
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with every Python task (UDFs, mapInPandas, stateful
# functions) so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
