"""Jobs that run caller-supplied Python through the hooks of
:mod:`tidemark.operators.udfs`, each over the sensor readings.

The functions given to the hooks here are small, self-contained examples of
the kind of logic a caller plugs in; the hooks do the distribution.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import udfs
from tidemark.plans.windows import windowed_readings
from tidemark.session import fresh_location, local_path
from tidemark.sinks.files import JsonLinesClient
from tidemark.sinks.writers import for_each_partition
from tidemark.sources import tables
from tidemark.streaming import keyed, stateful
from tidemark.streaming.runner import table_stream

ERROR_CODE = -999.0


def _to_fahrenheit(celsius: pd.Series) -> pd.Series:
    return celsius * 9.0 / 5.0 + 32.0


def _is_plausible(celsius: pd.Series) -> pd.Series:
    return celsius.notna() & (celsius != ERROR_CODE) & (celsius > -90.0) & (celsius < 150.0)


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's vectorised mapping (Celsius to Fahrenheit) in ``select`` and
    predicate (plausible value, not an error code) in ``where``."""
    to_f = udfs.map_rows(_to_fahrenheit, "double")
    plausible = udfs.map_rows(_is_plausible, "boolean")
    df = tables.readings(spark, data_dir, columns=["sensor_id", "temperature"])
    return df.where(plausible("temperature")).select(
        "reading_id", "sensor_id", "temperature", to_f("temperature").alias("temperature_f"))


def _alarm_levels(pdf: pd.DataFrame) -> pd.DataFrame:
    """Zero to three rows per reading: each alarm level it reaches."""
    levels = [("freezing", pdf["temperature"] < 32.0),
              ("deep_freeze", pdf["temperature"] < 0.0),
              ("error_code", pdf["temperature"] == ERROR_CODE)]
    parts = [pdf.loc[mask.fillna(False), ["reading_id", "sensor_id"]].assign(level=name)
             for name, mask in levels]
    return pd.concat(parts, ignore_index=True)


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's function giving zero to n rows per reading: one row per
    alarm level the reading reaches."""
    df = tables.readings(spark, data_dir, columns=["sensor_id", "temperature"])
    return udfs.flat_map(df, _alarm_levels, "reading_id bigint, sensor_id string, level string")


class _MeanAndSpread(udfs.Accumulator):
    """Count, mean and spread (max - min) from a mergeable accumulator."""

    def create(self):
        return (0, 0.0, float("inf"), float("-inf"))

    def add(self, acc, rows):
        v = np.asarray(rows["temperature"], dtype=float)
        if v.size == 0:
            return acc
        return (acc[0] + v.size, acc[1] + float(v.sum()), min(acc[2], float(v.min())), max(acc[3], float(v.max())))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3]))

    def finish(self, acc):
        n, total, lo, hi = acc
        return {"n": n, "mean_temp": total / n if n else None, "spread": hi - lo if n else None}


def udaf_mergeable(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per sensor and 5 s window, count, mean and spread of temperature from
    a caller's accumulator (create, add, merge, finish)."""
    return udfs.aggregate_mergeable(
        windowed_readings(spark, data_dir, size_ms), ["sensor_id", "window_start_ms"], _MeanAndSpread(),
        "sensor_id string, window_start_ms bigint, n bigint, mean_temp double, spread double",
        ["temperature"], tables.tasks_for(spark, data_dir, "readings"))


def _window_median(key, start, end, rows: pd.DataFrame) -> list[tuple]:
    temps = rows["temperature"].to_numpy(dtype=float)
    temps = temps[~np.isnan(temps)]
    median = float(np.median(temps)) if temps.size else None
    return [(key[0], start, end, int(temps.size), median)]


def udf_whole_window(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Per sensor and 10 s window, a caller's function over all the window's
    rows: the median temperature, which no incremental accumulator gives."""
    df = tables.readings(spark, data_dir, distinct=False, columns=["sensor_id", "ts_ms", "temperature"])
    return udfs.apply_per_window(df, ["sensor_id"], "ts_ms", size_ms, _window_median,
                                 "sensor_id string, window_start_ms bigint, window_end_ms bigint, "
                                 "n bigint, median_temp double", distinct_rows=True,
                                 partitions=tables.tasks_for(spark, data_dir, "readings"))


class _Warming(keyed.KeyedLogic):
    """Looks back on a sensor once a minute while it sends: its last temperature against that of the last look."""

    state = "looked_at double, last double"

    def on_row(self, key, state, row, timers):
        state["last"] = row.temperature
        if not timers:
            timers.add(row.ts_ms + 60_000)
        return ()

    def on_timer(self, key, state, at_ms, timers):
        if state["looked_at"] is not None and state["last"] > state["looked_at"]:
            yield key[0], at_ms, state["last"] - state["looked_at"]
        state["looked_at"] = state["last"]


def udf_keyed_process(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Per sensor, in event-time order, a caller's logic with state and a timer that outlive the query: by how much the
    sensor has warmed up from one look to the next, looks being a minute after the first reading since the last."""
    location = location or fresh_location(spark, "udf_keyed_process")
    readings = table_stream(spark, data_dir, "readings").select("sensor_id", "reading_id", "ts_ms", "temperature")
    known = readings.where("temperature IS NOT NULL AND NOT isnan(temperature)")
    return keyed.run_keyed(known, location, lambda rows: keyed.process_stream(
        rows, ["sensor_id"], "ts_ms", _Warming(), "sensor_id string, at_ms bigint, warmer_by double",
        stateful.LATENESS_MS, ["reading_id"], ["reading_id"]), "ts_ms")


class _GateCounts(keyed.KeyedLogic):
    """Counts the readings that pass an open gate, and reports them when it closes."""

    state = "opened_ms bigint, passed bigint"

    def on_row(self, key, state, row, timers):
        if row._input == 1:
            timers.add(row.ts_ms + row.duration_ms)
            if state["opened_ms"] is None:
                state.update(opened_ms=row.ts_ms, passed=0)
        elif state["opened_ms"] is not None:
            state["passed"] += 1
        return ()

    def on_timer(self, key, state, at_ms, timers):
        if state["opened_ms"] is not None:
            yield key[0], state["opened_ms"], at_ms, state["passed"]
        state["opened_ms"] = None


def udf_co_process(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Switches and readings sharing state and timers per sensor: a caller's logic that reports each time a gate was open
    and how many readings it let through, as soon as it has closed."""
    location = location or fresh_location(spark, "udf_co_process")
    rows = stateful.gate_inputs(table_stream(spark, data_dir, "readings"), table_stream(spark, data_dir, "switches"))
    return keyed.run_keyed(rows, location, lambda rows: keyed.process_stream(
        rows, ["sensor_id"], "ts_ms", _GateCounts(), "sensor_id string, opened_ms bigint, closed_ms bigint, passed bigint",
        stateful.LATENESS_MS, ["turn", "reading_id"], ["_input", "reading_id"]), "ts_ms")


def udf_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every reading through a caller's writer, one connection per
    task, and return what the store received."""
    folder = folder or fresh_location(spark, "udf_sink")
    target = local_path(folder)
    df = tables.readings(spark, data_dir, columns=["sensor_id", "ts_ms", "temperature"])

    def write(client, batch):
        client.write_rows([row.asDict() for row in batch])

    for_each_partition(df, lambda: JsonLinesClient(target), write)
    return spark.read.schema("reading_id bigint, sensor_id string, ts_ms bigint, temperature double").json(folder)


def udf_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading mapped by a function with per-task setup and teardown,
    tagged with the task that handled it."""
    df = tables.readings(spark, data_dir, distinct=False).select("reading_id", "sensor_id")

    def setup():
        return {"task": udfs.task_label(), "rows": 0}

    def tag(resource, pdf):
        resource["rows"] += len(pdf)
        return pdf.assign(task=resource["task"])

    def teardown(resource):
        resource.clear()

    return udfs.map_with_lifecycle(df, setup, tag, teardown, "reading_id bigint, sensor_id string, task string")
