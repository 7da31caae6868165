"""eventide: event-time ML features on Spark.

Turns raw user-interaction messages into windowed ML features (click rate,
average dwell time, content engagement rate and category affinity), keeps the
latest value of each feature in a queryable store, and reports late data,
freshness and the gap between batch and streaming results.  Every job is a
chain of DataFrame transforms that runs the same way on a batch table and on a
Structured Streaming source.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
