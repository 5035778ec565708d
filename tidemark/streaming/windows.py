"""Windowed aggregates over feed tables read as streams.

Two sinks are used:

* append mode with an event-time watermark: a window's row is written once,
  when the watermark passes its end; later rows for it are dropped;
* a keyed table: every micro-batch lands its rows by hour and replaces the
  windows of the hours it touched. Late rows revise their window, and a
  stopped job resumes from its checkpoint without recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import accepted_events
from tidemark.functions.time import to_timestamp_ms, window_start
from tidemark.session import fresh_location
from tidemark.streaming.runner import run_available, table_stream

HOUR_MS = 3_600_000


def _keyed_window_table(spark: SparkSession, data_dir: str, aggs, size_ms: int, location: str,
                        max_files_per_trigger: int | None, columns: list[str], result: str) -> DataFrame:
    """Keep ``location/windows`` at one row per sensor and window.

    Each micro-batch lands its readings by the hour in which their window
    starts; then the windows of those hours are computed anew from all landed
    readings, each id once, and replace the old ones. Every reading counts,
    however late, and a replayed batch changes nothing."""
    landed, target = f"{location}/landed", f"{location}/windows"
    start = window_start(F.col("ts_ms"), size_ms)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = (batch.where(F.col("ts_ms").isNotNull()).select("reading_id", "sensor_id", *columns, "ts_ms")
                .withColumn("window_start_ms", start)
                .withColumn("hour", F.floor(F.col("window_start_ms") / F.lit(HOUR_MS))))
        rows.write.mode("overwrite").partitionBy("hour").parquet(f"{landed}/batch_id={batch_id}")
        every = session.read.schema(rows.schema).parquet(landed)
        hours = [r["hour"] for r in every.where(F.col("batch_id") == batch_id).select("hour").distinct().collect()]
        (every.where(F.col("hour").isin(hours)).select(rows.columns).distinct()
         .groupBy("sensor_id", "window_start_ms", "hour").agg(*aggs)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(target))

    run_available(table_stream(spark, data_dir, "readings", max_files_per_trigger), f"{location}/checkpoint",
                  foreach_batch=refresh)
    return spark.read.schema(f"sensor_id string, window_start_ms bigint, {result}").parquet(target)


def resumable_window_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                           location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Count of distinct readings per sensor per 10 s window, maintained
    incrementally from the readings stream. Re-running with the same
    ``location`` resumes from its checkpoint and only reads new files."""
    location = location or fresh_location(spark, "resumable_window_count")
    table = _keyed_window_table(spark, data_dir, [F.count(F.lit(1)).alias("count")], size_ms, location,
                                max_files_per_trigger, [], "count bigint")
    return table.select("sensor_id", "window_start_ms",
                        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "count")


def window_avg_upsert(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                      location: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A keyed table of per-sensor 5 s window means kept up to date from the
    readings stream; a late reading revises its window's row in place."""
    location = location or fresh_location(spark, "window_avg_upsert")
    aggs = [F.avg("temperature").alias("avg_temp"), F.count("temperature").alias("n")]
    table = _keyed_window_table(spark, data_dir, aggs, size_ms, location, max_files_per_trigger, ["temperature"],
                                "avg_temp double, n bigint")
    return table.where(F.col("n") > 0).select(
        "sensor_id", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        "avg_temp", "n")


def tumbling_avg_stream(spark: SparkSession, data_dir: str, size_ms: int = 5000, delay_ms: int = 5000,
                        location: str | None = None) -> DataFrame:
    """The flagship window mean over the readings stream in append mode: a
    window is emitted once the event-time watermark (max time - delay) passes
    its end."""
    location = location or fresh_location(spark, "tumbling_avg_stream")
    stream = table_stream(spark, data_dir, "readings").where(
        F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull())
    # Copies share their event time as well, so one event-time watermark
    # serves both the de-duplication and the windows.
    timed = (stream.withColumn("event_ts", to_timestamp_ms(F.col("ts_ms")))
             .withWatermark("event_ts", f"{int(delay_ms)} milliseconds")
             .dropDuplicates(["reading_id", "event_ts"]))
    agg = (timed.groupBy("sensor_id", F.window("event_ts", f"{int(size_ms)} milliseconds"))
           .agg(F.avg("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("n")))
    out = agg.select("sensor_id", F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                     F.unix_millis(F.col("window.end")).alias("window_end_ms"), "avg_temp", "n")
    run_available(out, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")


def stream_event_time_window_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                                   delay_ms: int = 5000, location: str | None = None) -> DataFrame:
    """Counts per key per 10 s event-time window over the event lines read as
    a stream; each window is appended once the 5 s watermark closes it, and
    lines for an already closed window are dropped. Windows still open when
    the input ends stay unreported until later input advances the
    watermark."""
    location = location or fresh_location(spark, "stream_event_time_window_count")
    lines = table_stream(spark, data_dir, "event_lines")
    events = accepted_events(lines, keep=["line_id", "received_ts"])
    timed = events.withColumn("event_ts", to_timestamp_ms(F.col("event_ms"))).withWatermark(
        "event_ts", f"{int(delay_ms)} milliseconds")
    counts = (timed.groupBy("key", F.window("event_ts", f"{int(size_ms)} milliseconds"))
              .agg(F.count(F.lit(1)).alias("count")))
    out = counts.select("key", F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                        F.unix_millis(F.col("window.end")).alias("window_end_ms"), "count")
    run_available(out, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")


# DuckDB statements of the final tables of the keyed stream jobs (the tests compare with them).
RESUMABLE_WINDOW_COUNT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, ts_ms FROM readings WHERE ts_ms IS NOT NULL),
w AS (SELECT sensor_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms FROM r)
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS count
FROM w GROUP BY sensor_id, window_start_ms"""

WINDOW_AVG_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings
           WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL),
w AS (SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms, temperature FROM r)
SELECT sensor_id, window_start_ms, window_start_ms + 5000 AS window_end_ms, avg(temperature) AS avg_temp,
       count(*) AS n
FROM w GROUP BY sensor_id, window_start_ms"""
