"""Tumbling and sliding event-time window aggregates on epoch-ms columns.

Windows are ``[start, start + size)`` aligned to the epoch. Aggregates are
plain Spark aggregate expressions, so Spark runs a partial aggregate before
the shuffle and a final one after it: a hot key costs one partial row per
input partition and window, never a whole task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import sliding_starts, window_start

WINDOW_START = "window_start_ms"
WINDOW_END = "window_end_ms"


def tumbling_aggregate(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int,
                       aggs: list[Column], offset_ms: int = 0) -> DataFrame:
    """One row per key and non-empty window with ``aggs`` and the bounds."""
    start = window_start(F.col(ts_ms), size_ms, offset_ms).alias(WINDOW_START)
    return (df.where(F.col(ts_ms).isNotNull())
            .groupBy(*keys, start).agg(*aggs)
            .withColumn(WINDOW_END, F.col(WINDOW_START) + F.lit(size_ms)))


def sliding_aggregate(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int,
                      slide_ms: int, aggs: list[Column]) -> DataFrame:
    """One row per key and non-empty sliding window ``[s, s + size)``, ``s`` a
    multiple of ``slide``; each row feeds ``size / slide`` windows."""
    exploded = (df.where(F.col(ts_ms).isNotNull())
                .withColumn(WINDOW_START, F.explode(sliding_starts(F.col(ts_ms), size_ms, slide_ms))))
    return (exploded.groupBy(*keys, WINDOW_START).agg(*aggs)
            .withColumn(WINDOW_END, F.col(WINDOW_START) + F.lit(size_ms)))


def mean(col: str, name: str = "avg_temp") -> Column:
    """Arithmetic mean of the non-null values."""
    return F.avg(F.col(col)).alias(name)


def last_by(col: str, order: list[str], name: str) -> Column:
    """Value of ``col`` at the greatest ``order`` among rows where it is set."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*order))).alias(name)
