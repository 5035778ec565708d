"""Timer-driven reports over live feeds, each a :class:`~tidemark.streaming.keyed.KeyedLogic`.

Rows wait until the feed's clock is ``lateness_ms`` past them. The default covers
the latest deliveries of the sensors, so a report equals that over a table, however
the input was cut and however often the job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms
from tidemark.session import fresh_location
from tidemark.streaming.keyed import KeyedLogic, both, keyed_state_store, process_stream, run_keyed
from tidemark.streaming.runner import table_stream

LATENESS_MS = 4 * 3_600_000
ARRIVAL_LATENESS_MS = 10_000


class RisingAlerts(KeyedLogic):
    """A rise arms a timer ``hold_ms`` later unless one is pending, a fall cancels it; expiry raises the alert."""

    state = "last double"

    def __init__(self, hold_ms: int):
        self.hold = hold_ms

    def on_row(self, key, state, row, timers):
        last, state["last"] = state["last"], row.temperature
        if last is not None and row.temperature > last and not timers:
            timers.add(row.arrival_ms + self.hold)
        elif last is not None and row.temperature < last:
            timers.clear()
        return ()

    def on_timer(self, key, state, at_ms, timers):
        yield key[0], at_ms


def rising_alerts_stream(readings: DataFrame, hold_ms: int = 1000,
                         lateness_ms: int = ARRIVAL_LATENESS_MS) -> DataFrame:
    """Rising-temperature alerts on the arrival clock (``arrival_ms``): they are raised even if the sensor sends nothing
    more. Each reading has a temperature."""
    return process_stream(readings, ["sensor_id"], "arrival_ms", RisingAlerts(hold_ms),
                          "sensor_id string, alert_ms bigint", lateness_ms, ["reading_id"], ["reading_id"], 1000)


def stream_rising_temperature_alert(spark: SparkSession, data_dir: str, hold_ms: int = 1000,
                                    location: str | None = None, closing: bool = True) -> DataFrame:
    """Rising-temperature alerts from the readings stream, on the arrival clock."""
    location = location or fresh_location(spark, "stream_rising_temperature_alert")
    readings = table_stream(spark, data_dir, "readings").where("temperature IS NOT NULL").select(
        "sensor_id", "reading_id", "temperature", epoch_ms("ingest_ts").alias("arrival_ms"))
    return run_keyed(readings, location, lambda rows: rising_alerts_stream(rows, hold_ms), "arrival_ms", closing)


class Gate(KeyedLogic):
    """A switch opens the gate and schedules a close; readings pass while it is open."""

    state = "open boolean"

    def on_row(self, key, state, row, timers):
        if row._input == 1:
            state["open"] = True
            timers.add(row.ts_ms + row.duration_ms)
        elif state["open"]:
            yield row.reading_id, key[0], row.ts_ms, row.temperature

    def on_timer(self, key, state, at_ms, timers):
        state["open"] = False
        return ()


def gate_inputs(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings (input 0) and switches (input 1) under the same names; rows that open nothing or match nothing are left
    out. A switch comes before readings of its millisecond."""
    opening = switches.where("duration_ms > 0").select(
        "sensor_id", F.col("switch_ms").alias("ts_ms"), F.col("switch_id").alias("reading_id"), "duration_ms")
    rows = both(readings.select("sensor_id", "ts_ms", "reading_id", "temperature"), opening)
    return rows.where(F.col("sensor_id").isNotNull()).withColumn("turn", 1 - F.col("_input"))


def gate_stream(rows: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Readings of :func:`gate_inputs` that pass their sensor's gate; every scheduled close takes effect."""
    return process_stream(rows, ["sensor_id"], "ts_ms", Gate(),
                          "reading_id bigint, sensor_id string, ts_ms bigint, temperature double", lateness_ms,
                          ["turn", "reading_id"], ["_input", "reading_id"])


def stream_control_gate(spark: SparkSession, data_dir: str, location: str | None = None,
                        closing: bool = True) -> DataFrame:
    """Gate the readings stream by the switches stream, per sensor."""
    location = location or fresh_location(spark, "stream_control_gate")
    rows = gate_inputs(table_stream(spark, data_dir, "readings"), table_stream(spark, data_dir, "switches"))
    return run_keyed(rows, location, gate_stream, "ts_ms", closing)


class PeriodicCounts(KeyedLogic):
    """A reading arms a timer if none is pending; each expiry reports how many readings came so far."""

    state = "count bigint"

    def __init__(self, period_ms: int):
        self.period = period_ms

    def on_row(self, key, state, row, timers):
        state["count"] = (state["count"] or 0) + 1
        if not timers:
            timers.add(row.ts_ms + self.period)
        return ()

    def on_timer(self, key, state, at_ms, timers):
        yield key[0], at_ms, state["count"]


def periodic_reports_stream(readings: DataFrame, period_ms: int = 10_000, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """The self-re-arming report timer of each sensor of a readings stream. Count and deadline are saved with every
    micro-batch, so a restarted query goes on instead of counting anew."""
    return process_stream(readings, ["sensor_id"], "ts_ms", PeriodicCounts(period_ms),
                          "sensor_id string, report_ms bigint, count bigint", lateness_ms, ["reading_id"], ["reading_id"])


def _readings_of(spark: SparkSession, data_dir: str, sensor: str, max_files_per_trigger: int | None = None) -> DataFrame:
    readings = table_stream(spark, data_dir, "readings", max_files_per_trigger)
    return readings.where(F.col("sensor_id") == F.lit(sensor)).select("sensor_id", "reading_id", "ts_ms")


def start_periodic_count_report(spark: SparkSession, data_dir: str, location: str, sensor: str = "sensor_1",
                                period_ms: int = 10_000, trigger: str = "10 seconds"):
    """Start the report as a long-running query that saves its state every ``trigger``; returns the running
    ``StreamingQuery``."""
    reports = periodic_reports_stream(_readings_of(spark, data_dir, sensor), period_ms)
    with keyed_state_store(spark):
        return (reports.writeStream.option("checkpointLocation", f"{location}/checkpoint")
                .format("parquet").option("path", f"{location}/output")
                .trigger(processingTime=trigger).start())


def stream_periodic_count_report(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                                 period_ms: int = 10_000, location: str | None = None,
                                 closing: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report over everything available now; rerunning with the same ``location`` resumes from the saved state."""
    location = location or fresh_location(spark, "periodic_count_report")
    return run_keyed(_readings_of(spark, data_dir, sensor, max_files_per_trigger), location,
                     lambda rows: periodic_reports_stream(rows, period_ms), "ts_ms", closing)


class Silences(KeyedLogic):
    """Each reading arms a timer ``least_ms`` later in place of the one before; expiry tells of a silence, the next
    reading of its end."""

    state = "last_ms bigint, silent boolean"

    def __init__(self, least_ms: int):
        self.least = least_ms

    def on_row(self, key, state, row, timers):
        if state["silent"]:
            yield key[0], state["last_ms"], row.ts_ms
        state.update(last_ms=row.ts_ms, silent=False)
        timers.clear()
        timers.add(row.ts_ms + self.least)

    def on_timer(self, key, state, at_ms, timers):
        state["silent"] = True
        yield key[0], state["last_ms"], None


def sensor_silence_stream(spark: SparkSession, data_dir: str, least_ms: int = 60_000, location: str | None = None,
                          closing: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per sensor, each stretch of at least ``least_ms`` without readings: a row without ``silent_to_ms`` once it has
    lasted so long, whether or not another reading follows, and a second one with it when the sensor is back."""
    location = location or fresh_location(spark, "sensor_silence_stream")
    readings = table_stream(spark, data_dir, "readings", max_files_per_trigger).select("sensor_id", "ts_ms")
    return run_keyed(readings, location, lambda rows: process_stream(
        rows, ["sensor_id"], "ts_ms", Silences(least_ms), "sensor_id string, silent_from_ms bigint, silent_to_ms bigint",
        LATENESS_MS, unique=["ts_ms"]), "ts_ms", closing)
