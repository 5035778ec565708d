"""A seeded, distributed generator of sensor readings for load tests.

Each sensor has a fixed Gaussian baseline (mean 0, sd 20 around 60 by
default); at every tick each sensor reports its baseline plus fresh Gaussian
noise (sd 10), all sensors sharing the tick's timestamp. Values come from an
integer hash of (seed, sensor, tick) through the Box-Muller transform, so
they do not depend on how Spark partitions the ticks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(*parts: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the parts."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def _gaussian(seed: int, *parts: Column) -> Column:
    u1 = _uniform(F.lit(seed), F.lit(1), *parts)
    u2 = _uniform(F.lit(seed), F.lit(2), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def synthetic_readings(spark: SparkSession, ticks: int, sensors: int = 10, start_ms: int = 0,
                       tick_ms: int = 100, seed: int = 42, mean: float = 60.0,
                       baseline_sd: float = 20.0, noise_sd: float = 10.0,
                       partitions: int | None = None) -> DataFrame:
    """``ticks * sensors`` readings: ``sensor_id`` is ``sensor_1`` to
    ``sensor_<sensors>``, ``ts_ms`` advances ``tick_ms`` per tick."""
    ids = spark.range(0, ticks * sensors, numPartitions=partitions) if partitions else spark.range(0, ticks * sensors)
    tick = F.floor(F.col("id") / F.lit(sensors))
    sensor = F.pmod(F.col("id"), F.lit(sensors)) + F.lit(1)
    baseline = F.lit(mean) + F.lit(baseline_sd) * _gaussian(seed, sensor)
    noise = F.lit(noise_sd) * _gaussian(seed, sensor, tick)
    return ids.select(
        F.col("id").alias("reading_id"),
        F.concat(F.lit("sensor_"), sensor.cast("string")).alias("sensor_id"),
        (F.lit(start_ms) + tick * F.lit(tick_ms)).cast("long").alias("ts_ms"),
        F.round(baseline + noise, 2).alias("temperature"))
