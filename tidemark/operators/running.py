"""Running (per-row) aggregates per key in arrival order.

A keyed stream folds each new row into the key's state and emits the state
after every row. On a table that is an ordered scan per key; the bucketed scan
keeps a hot key from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Carry, ordered_scan


def running_min(df: DataFrame, keys: list[str], order: list[str], value: str,
                first_of: list[str] = (), name: str = "min_temp",
                sample: DataFrame | None = None, distinct_rows: bool = False) -> DataFrame:
    """Add the key's running minimum of ``value`` (nulls skipped, this row
    included) and, for each column in ``first_of``, the value at the key's
    first row as ``first_<column>``."""
    carries = [Carry(name, "min", F.col(value), inclusive=True)]
    carries += [Carry(f"first_{c}", "first", F.col(c)) for c in first_of]
    return ordered_scan(df, keys, order, carries, sample=sample, distinct_rows=distinct_rows)


def running_reduce_min(df: DataFrame, keys: list[str], order: list[str], value: str,
                       time_col: str, sample: DataFrame | None = None,
                       distinct_rows: bool = False) -> DataFrame:
    """A running fold that passes the key's first row unchanged and turns
    every later row into ``(key, 0, lowest value so far)``."""
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    scanned = ordered_scan(df, keys, order, [
        Carry("_min", "min", F.col(value), inclusive=True),
        Carry("_first", "first", position),
    ], sample=sample, distinct_rows=distinct_rows)
    first = position == F.col("_first")
    return (scanned
            .withColumn(time_col, F.when(first, F.col(time_col)).otherwise(F.lit(0)))
            .withColumn(value, F.when(first, F.col(value)).otherwise(F.col("_min")))
            .drop("_min", "_first"))


def running_count(df: DataFrame, keys: list[str], order: list[str], name: str = "count",
                  sample: DataFrame | None = None) -> DataFrame:
    """Add how many rows of the key came before this one, this one included."""
    return ordered_scan(df, keys, order, [Carry(name, "sum", F.lit(1), inclusive=True)], sample=sample)
