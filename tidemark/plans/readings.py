"""Keyed jobs over the sensor readings: running folds, lateness report and
the latest value per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.operators import lateness as L
from tidemark.operators.running import running_min as _running_min
from tidemark.operators.running import running_reduce_min
from tidemark.sources import tables


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its sensor's running minimum temperature, keeping the
    sensor's first reading's event time (a keyed ``min``, not an arg-min)."""
    # Copies are dropped inside the scan's own partitioning (no separate shuffle).
    df = tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms", "temperature"])
    out = _running_min(df, ["sensor_id"], ["reading_id"], "temperature", first_of=["ts_ms"],
                       sample=tables.readings(spark, data_dir, distinct=False), distinct_rows=True)
    return out.select("reading_id", "sensor_id", F.col("first_ts_ms").alias("ts_ms"), "min_temp")


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold per sensor: the first reading passes unchanged, later ones
    become (sensor, 0, lowest temperature so far)."""
    df = tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms", "temperature"])
    raw = tables.readings(spark, data_dir, distinct=False)
    return running_reduce_min(df, ["sensor_id"], ["reading_id"], "temperature", "ts_ms", sample=raw,
                              distinct_rows=True).select(
        "reading_id", "sensor_id", "ts_ms", "temperature")


def late_rows_report(spark: SparkSession, data_dir: str, delay_ms: int = 5000,
                     bucket_ms: int = 3_600_000) -> DataFrame:
    """Per sensor and hour of event time: readings, how many were late against
    the feed-wide bounded watermark, and the largest lag behind it."""
    df = (tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms"])
          .where(F.col("ts_ms").isNotNull()))
    raw = tables.readings(spark, data_dir, distinct=False)
    df = L.with_watermark_column(df, ["reading_id"], "ts_ms", delay_ms, sample=raw, distinct_rows=True)
    late = L.is_late("ts_ms", "wm_ms")
    return (df.groupBy("sensor_id", window_start(F.col("ts_ms"), bucket_ms).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(late, F.lit(1))).alias("late"),
                 F.max(F.when(late, F.col("wm_ms") - F.col("ts_ms"))).alias("max_lag_ms")))


def latest_temperature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's most recently delivered reading (highest id) and how many
    distinct readings it has sent."""
    df = (tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])
          .where(F.col("sensor_id").isNotNull()))
    # One primitive max_by per column keeps the aggregate hash-based.
    return df.groupBy("sensor_id").agg(
        F.max("reading_id").alias("reading_id"),
        F.max_by("ts_ms", "reading_id").alias("ts_ms"),
        F.max_by("temperature", "reading_id").alias("temperature"),
        F.count(F.lit(1)).alias("readings_seen"))


# DuckDB statements of the results (the tests compare the jobs with them).
_DISTINCT = "SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings"

RUNNING_MIN_SQL = f"""
SELECT reading_id, sensor_id,
       first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY reading_id) AS ts_ms,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS min_temp
FROM ({_DISTINCT})"""

RUNNING_REDUCE_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id) AS rn,
         min(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS m
  FROM ({_DISTINCT}))
SELECT reading_id, sensor_id, CASE WHEN rn = 1 THEN ts_ms ELSE 0 END AS ts_ms,
       CASE WHEN rn = 1 THEN temperature ELSE m END AS temperature
FROM s"""

LATE_ROWS_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({_DISTINCT}) WHERE ts_ms IS NOT NULL),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
                AS wm FROM r),
l AS (SELECT *, coalesce(ts_ms < wm, false) AS late,
             ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms FROM w)
SELECT sensor_id, hour_start_ms, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       max(CASE WHEN late THEN wm - ts_ms END) AS max_lag_ms
FROM l GROUP BY sensor_id, hour_start_ms"""

LATEST_TEMPERATURE_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id DESC) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS readings_seen
  FROM ({_DISTINCT}) WHERE sensor_id IS NOT NULL)
SELECT sensor_id, reading_id, ts_ms, temperature, readings_seen FROM r WHERE rn = 1"""
