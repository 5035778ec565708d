"""Stream-stream interval join with watermarks bounding the kept state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import to_timestamp_ms
from tidemark.session import fresh_location
from tidemark.streaming.runner import run_available, table_stream


def _actions(spark: SparkSession, data_dir: str, action: str, lateness: str) -> DataFrame:
    stream = table_stream(spark, data_dir, "user_actions")
    timed = (stream.where(F.col("action") == action)
             .withColumn("event_ts", to_timestamp_ms(F.col("ts_ms")))
             .withWatermark("event_ts", lateness)
             .dropDuplicates(["action_id", "event_ts"]))
    return timed


def stream_interval_join(spark: SparkSession, data_dir: str, lower_ms: int = -600_000,
                         upper_ms: int = 0, lateness: str = "30 minutes",
                         location: str | None = None) -> DataFrame:
    """Clicks joined with the same user's browses in the 10 minutes up to and
    including the click, from two action streams.

    Both sides carry an event-time watermark (tolerating ``lateness``); with
    the time-range condition Spark can drop buffered rows that can no longer
    match, so the join state stays bounded by the band plus the lateness."""
    location = location or fresh_location(spark, "stream_interval_join")
    clicks = _actions(spark, data_dir, "click", lateness).select(
        F.col("action_id").alias("click_id"), F.col("user_id").alias("click_user"),
        F.col("ts_ms").alias("click_ms"), F.col("event_ts").alias("click_ts"))
    browses = _actions(spark, data_dir, "browse", lateness).select(
        F.col("action_id").alias("browse_id"), F.col("user_id").alias("browse_user"),
        F.col("ts_ms").alias("browse_ms"), F.col("event_ts").alias("browse_ts"))
    cond = ((F.col("click_user") == F.col("browse_user"))
            & (F.col("browse_ts") >= F.col("click_ts") + F.expr(f"INTERVAL {int(lower_ms)} MILLISECONDS"))
            & (F.col("browse_ts") <= F.col("click_ts") + F.expr(f"INTERVAL {int(upper_ms)} MILLISECONDS")))
    pairs = clicks.join(browses, cond, "inner").select(
        "click_id", "browse_id", F.col("click_user").alias("user_id"), "click_ms", "browse_ms")
    run_available(pairs, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")
