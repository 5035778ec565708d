"""Timer-driven jobs over the sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.timers import periodic_reports, rising_alerts
from tidemark.sources import tables


def rising_temperature_alert(spark: SparkSession, data_dir: str, hold_ms: int = 1000,
                             zero_resets: bool = False) -> DataFrame:
    """Alert when a sensor's temperature keeps rising: a rise arms a 1 s
    timer, a fall cancels it, expiry raises the alert."""
    raw = tables.readings(spark, data_dir, distinct=False)
    df = tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms", "temperature"])
    return rising_alerts(df, "sensor_id", "ts_ms", "temperature", "reading_id", hold_ms, zero_resets,
                         sample=raw, distinct_rows=True)


def periodic_count_report(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                          period_ms: int = 10_000) -> DataFrame:
    """For one sensor, a reading arms a 10 s timer if none is pending; each
    expiry reports the sensor's cumulative reading count."""
    df = (tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms"])
          .where(F.col("sensor_id") == F.lit(sensor)))
    raw = tables.readings(spark, data_dir, distinct=False).where(F.col("sensor_id") == F.lit(sensor))
    return periodic_reports(df, "sensor_id", "ts_ms", "reading_id", period_ms, sample=raw,
                            distinct_rows=True).select(
        "sensor_id", "report_ms", "count")
