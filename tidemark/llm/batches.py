"""How much text Spark hands to Python at a time."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches() -> None:
    """Have the active session send rows to Python in batches of BATCH_BYTES, unless it has a bound of its own.

    Texts differ widely in length, so a number of rows does not bound the memory that a batch takes.
    """
    spark = SparkSession.active()
    if spark.conf.get(SETTING, None) is None:
        spark.conf.set(SETTING, str(BATCH_BYTES))


def release_unused() -> None:
    """Give back the memory that Arrow keeps of earlier batches in this Python worker, which lives on after a task."""
    pa.default_memory_pool().release_unused()
