"""Window jobs over the sensor readings.

All of them read ``readings`` from a data folder, drop rows without an event
time, skip null temperatures, and group by sensor (a null sensor id is a
group of its own) and epoch-aligned windows of ``ts_ms``. Every row counts
however late it arrived, because a table has the whole history.

Aggregates that are idempotent under re-delivered copies (min, max, last)
skip de-duplication and its shuffle; counts and means drop copies where the
readings of a window meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.operators.windows import (WINDOW_END, WINDOW_START, last_by, mean,
                                        sliding_aggregate, tumbling_aggregate)
from tidemark.sources import tables


def _timed_readings(spark: SparkSession, data_dir: str, distinct: bool) -> DataFrame:
    return (tables.readings(spark, data_dir, distinct=distinct, columns=["sensor_id", "ts_ms", "temperature"])
            .where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()))


def windowed_readings(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Temperature, sensor and window start of each reading, copies removed.

    The readings are shuffled once, to places by sensor and window, where their copies meet as well. A window of up to a
    minute has one place, so an aggregate of it needs no further exchange."""
    framed = _timed_readings(spark, data_dir, distinct=False).select(
        "reading_id", "sensor_id", window_start(F.col("ts_ms"), size_ms).alias(WINDOW_START), "temperature")
    return tables.distinct_within(framed, ["sensor_id", WINDOW_START], "reading_id", parts=1 if size_ms <= 60_000 else 8,
                                  tasks=tables.tasks_for(spark, data_dir, "readings"))


def window_means(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature and reading count per sensor and tumbling window."""
    return (windowed_readings(spark, data_dir, size_ms).groupBy("sensor_id", WINDOW_START)
            .agg(mean("temperature"), F.count(F.lit(1)).alias("n"))
            .withColumn(WINDOW_END, F.col(WINDOW_START) + F.lit(size_ms)))


def tumbling_avg_with_bounds(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor per 5-second window, with bounds and count."""
    return window_means(spark, data_dir, size_ms).select(
        "sensor_id", WINDOW_START, WINDOW_END, "avg_temp", "n")


def tumbling_avg(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor per window, without the bounds.

    The mean is a mergeable (sum, count) accumulator: Spark keeps partial
    sums per input partition and merges them after the shuffle."""
    return window_means(spark, data_dir, size_ms).select("sensor_id", "avg_temp")


def tumbling_avg_full_window(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Mean per sensor and window from all of the window's rows, with bounds.

    The mean of all rows equals the incremental mean, so this shares the
    incremental plan; :func:`tidemark.operators.udfs.apply_per_window` is the
    hook for functions that really need every row."""
    return window_means(spark, data_dir, size_ms).select(
        "sensor_id", "avg_temp", WINDOW_START, WINDOW_END)


def tumbling_min_max(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Lowest and highest temperature per sensor per window, with its end."""
    df = _timed_readings(spark, data_dir, distinct=False)
    return tumbling_aggregate(df, ["sensor_id"], "ts_ms", size_ms, [
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
    ]).select("sensor_id", WINDOW_START, "min_temp", "max_temp", WINDOW_END)


def tumbling_last_max(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Last temperature (by event time, then arrival id) and the highest, per
    sensor and window: what an accumulator that overwrites its "minimum" with
    each new value actually reports."""
    df = _timed_readings(spark, data_dir, distinct=False)
    return tumbling_aggregate(df, ["sensor_id"], "ts_ms", size_ms, [
        last_by("temperature", ["ts_ms", "reading_id"], "last_temp"),
        F.max("temperature").alias("max_temp"),
    ]).select("sensor_id", WINDOW_START, "last_temp", "max_temp", WINDOW_END)


def sliding_min(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                slide_ms: int = 5000) -> DataFrame:
    """Lowest temperature per sensor over 10 s windows sliding by 5 s."""
    df = _timed_readings(spark, data_dir, distinct=False)
    return sliding_aggregate(df, ["sensor_id"], "ts_ms", size_ms, slide_ms, [
        F.min("temperature").alias("min_temp"),
    ]).select("sensor_id", WINDOW_START, WINDOW_END, "min_temp")


# DuckDB statements of the results, one per job, over views named like the tables; the tests
# compare the jobs with them.
DISTINCT_TIMED_READINGS = """
  SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings
  WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL"""

WINDOW_MEANS_SQL = f"""
WITH r AS ({DISTINCT_TIMED_READINGS}),
w AS (SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms, temperature FROM r)
SELECT sensor_id, window_start_ms, window_start_ms + 5000 AS window_end_ms,
       avg(temperature) AS avg_temp, count(*) AS n
FROM w GROUP BY sensor_id, window_start_ms"""

TUMBLING_AVG_WITH_BOUNDS_SQL = f"""
SELECT sensor_id, window_start_ms, window_end_ms, avg_temp, n FROM ({WINDOW_MEANS_SQL})"""

TUMBLING_AVG_SQL = f"""
SELECT sensor_id, avg_temp FROM ({WINDOW_MEANS_SQL})"""

TUMBLING_AVG_FULL_WINDOW_SQL = f"""
SELECT sensor_id, avg_temp, window_start_ms, window_end_ms FROM ({WINDOW_MEANS_SQL})"""

TUMBLING_MIN_MAX_SQL = f"""
WITH w AS (SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms, temperature
           FROM ({DISTINCT_TIMED_READINGS}))
SELECT sensor_id, window_start_ms, min(temperature) AS min_temp, max(temperature) AS max_temp,
       window_start_ms + 5000 AS window_end_ms
FROM w GROUP BY sensor_id, window_start_ms"""

TUMBLING_LAST_MAX_SQL = f"""
WITH w AS (SELECT reading_id, sensor_id, ts_ms, temperature,
                  ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms
           FROM ({DISTINCT_TIMED_READINGS}))
SELECT sensor_id, window_start_ms, arg_max(temperature, (ts_ms, reading_id)) AS last_temp,
       max(temperature) AS max_temp, window_start_ms + 5000 AS window_end_ms
FROM w GROUP BY sensor_id, window_start_ms"""

SLIDING_MIN_SQL = f"""
WITH r AS ({DISTINCT_TIMED_READINGS}),
p AS (SELECT sensor_id, temperature, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS pane FROM r),
w AS (SELECT sensor_id, temperature, pane AS window_start_ms FROM p
      UNION ALL SELECT sensor_id, temperature, pane - 5000 FROM p)
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, min(temperature) AS min_temp
FROM w GROUP BY sensor_id, window_start_ms"""
