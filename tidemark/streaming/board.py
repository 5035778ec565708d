"""Live tables that follow a queue topic or a line feed: each micro-batch adds to the windows that it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parse import accepted_events, sensor_message_fields
from tidemark.functions.text import json_object
from tidemark.functions.time import window_start
from tidemark.session import fresh_location
from tidemark.sources.tables import MESSAGE_COORDINATES
from tidemark.streaming.merged import MergedTable, SeenOffsets
from tidemark.streaming.runner import run_available, table_stream

BOARD_MS, COUNT_MS = 5000, 10_000
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def window_fits(ts_ms: Column, size_ms: int) -> Column:
    """Whether both bounds of the tumbling window that holds ``ts_ms`` fit 64 bits."""
    return (ts_ms >= -(-LEAST // size_ms) * size_ms) & (ts_ms < MOST // size_ms * size_ms)


def start_query(rows: DataFrame, checkpoint: str, each_batch: Callable, every: str) -> StreamingQuery:
    """Run until stopped, a micro-batch each ``every``."""
    return (rows.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=every)
            .foreachBatch(each_batch).start())


class SensorBoard:
    """Per-sensor statistics of a topic's readings, with alarms and unreadable records sent elsewhere.

    ``records`` is any stream with ``topic``, ``msg_partition``, ``msg_offset``, ``msg_ts``, ``msg_key`` and ``value``: a
    queue reader or landed records. All state lies below ``location``, so a stopped board goes on where it was.

    * ``board``: per sensor and 5-second window the number, sum, lowest and highest of temperatures, and the alarms;
    * ``quarantine/batch_id=N``: records that are no readings, as they came;
    * ``alarms/batch_id=N``: a message for each temperature below ``threshold``, also given to ``send(messages)``. If a
      batch fails after sending, its messages are sent again: they hold the record's coordinates, which tell repeats.
    """

    def __init__(self, records: DataFrame, location: str, topic: str = "sensor-raw", threshold: float = 32.0,
                 send: Callable[[DataFrame], None] | None = None):
        self.records = self.parsed(records, topic)
        self.location, self.threshold, self.send = location, threshold, send
        self.seen = SeenOffsets(f"{location}/seen")
        self.table = MergedTable(
            f"{location}/board", "sensor_id string, window_start_ms bigint",
            "n bigint, total double, min_temp double, max_temp double, alarms bigint",
            ["sum", "sum", "min", "max", "sum"], "window_start_ms")

    @staticmethod
    def parsed(records: DataFrame, topic: str) -> DataFrame:
        fields = sensor_message_fields("value")
        fits = F.coalesce(window_fits(F.col("ts_ms"), BOARD_MS), F.lit(False))
        return (records.where(F.col("topic") == topic)
                .select(*MESSAGE_COORDINATES, "msg_ts", "msg_key", "value",
                        *(value.alias(name) for name, value in fields.items()))
                .withColumn("accepted", F.col("accepted") & fits))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take the records that are new and hand them to all outputs."""
        new = self.seen.new(batch, batch_id).persist()
        try:
            (new.where(~F.col("accepted")).select(*MESSAGE_COORDINATES, "msg_ts", "msg_key", "value")
             .write.mode("overwrite").parquet(f"{self.location}/quarantine/batch_id={batch_id}"))
            alarm = F.col("temperature") < self.threshold
            messages = new.where(F.col("accepted") & alarm).select(
                F.col("sensor_id").alias("msg_key"),
                json_object(*MESSAGE_COORDINATES, "sensor_id", "ts_ms", "temperature").alias("value"))
            target = f"{self.location}/alarms/batch_id={batch_id}"
            messages.write.mode("overwrite").parquet(target)
            if self.send:
                self.send(batch.sparkSession.read.schema(messages.schema).parquet(target))
            windows = (new.where("accepted")
                       .groupBy("sensor_id", window_start("ts_ms", BOARD_MS).alias("window_start_ms"))
                       .agg(F.count("*").alias("n"), F.sum("temperature").alias("total"),
                            F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
                            F.count_if(alarm).alias("alarms")))
            self.table.merge(windows, batch_id)
            self.seen.add(new, batch_id)
        finally:
            new.unpersist()

    def run(self) -> DataFrame:
        """Take what there is now, and return the board."""
        run_available(self.records, f"{self.location}/checkpoint", foreach_batch=self.add)
        return self.read(self.records.sparkSession)

    def start(self, every: str = "5 seconds") -> StreamingQuery:
        return start_query(self.records, f"{self.location}/checkpoint", self.add, every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select(
            "sensor_id", "window_start_ms", (F.col("window_start_ms") + BOARD_MS).alias("window_end_ms"), "n",
            (F.col("total") / F.col("n")).alias("avg_temp"), "min_temp", "max_temp", "alarms")


def queue_to_sensor_board(spark: SparkSession, data_dir: str, location: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The sensor board over the landed records of the raw topic."""
    location = location or fresh_location(spark, "queue_to_sensor_board")
    return SensorBoard(table_stream(spark, data_dir, "sensor_messages", max_files_per_trigger), location).run()


class LiveCounts:
    """Lines per key and 10-second window of event time, shown while the window is open.

    ``lines`` is any stream with ``line``. After each micro-batch the table holds the count of every window so far; late
    lines correct theirs. ``shown/batch_id=N`` holds what there was to show at each second of event time that brought
    lines, which never falls from one second to the next."""

    def __init__(self, lines: DataFrame, location: str):
        events = accepted_events(lines, keep=[]).where(window_fits(F.col("event_ms"), COUNT_MS))
        self.events, self.location = events, location
        self.table = MergedTable(
            f"{location}/counts", "key string, window_start_ms bigint", "count bigint", ["sum"], "window_start_ms")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["key", "window_start_ms"]
        seconds = batch.groupBy("key", window_start("event_ms", COUNT_MS).alias("window_start_ms"), "event_ms").agg(
            F.count("*").alias("count")).persist()
        try:
            before = self.table.before(batch.sparkSession, batch_id, self.table.slices_of(seconds))
            so_far = F.sum("count").over(Window.partitionBy(*keys).orderBy("event_ms"))
            shown = seconds.withColumn("count", so_far).join(before.withColumnRenamed("count", "earlier"), keys, "left")
            (shown.select(*keys, "event_ms", (F.col("count") + F.coalesce("earlier", F.lit(0))).alias("count"))
             .write.mode("overwrite").parquet(f"{self.location}/shown/batch_id={batch_id}"))
            self.table.merge(seconds, batch_id)
        finally:
            seconds.unpersist()

    def run(self) -> DataFrame:
        """Take what there is now, and return all counts."""
        run_available(self.events, f"{self.location}/checkpoint", foreach_batch=self.add)
        return self.read(self.events.sparkSession)

    def start(self, every: str = "1 second") -> StreamingQuery:
        return start_query(self.events, f"{self.location}/checkpoint", self.add, every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select(
            "key", "window_start_ms", (F.col("window_start_ms") + COUNT_MS).alias("window_end_ms"), "count")


def live_event_counts(spark: SparkSession, data_dir: str, location: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts of the event lines per key and window, kept up to date from the line feed."""
    location = location or fresh_location(spark, "live_event_counts")
    return LiveCounts(table_stream(spark, data_dir, "event_lines", max_files_per_trigger), location).run()


# DuckDB statements of the tables after the whole input (the tests compare with them).
QUEUE_TO_SENSOR_BOARD_SQL = r"""
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trim(value, E' \t\n\x0b\f\r') AS v
           FROM sensor_messages WHERE topic = 'sensor-raw'),
b AS (SELECT string_split(CASE WHEN v LIKE 'SensorReading(%)' THEN v[15:-2] ELSE v END, ',') AS f FROM m),
p AS (SELECT trim(f[1], E' \t\n\x0b\f\r') AS sensor_id, trim(f[2], E' \t\n\x0b\f\r') AS t,
             trim(f[3], E' \t\n\x0b\f\r') AS x FROM b WHERE len(f) = 3),
r AS (SELECT sensor_id, TRY_CAST(t AS BIGINT) AS ts_ms, TRY_CAST(x AS DOUBLE) AS temperature FROM p
      WHERE sensor_id <> '' AND regexp_full_match(t, '[+-]?[0-9]+')
        AND regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
w AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms FROM r
      WHERE ts_ms BETWEEN -9223372036854775000 AND 9223372036854774999 AND isfinite(temperature))
SELECT sensor_id, window_start_ms, window_start_ms + 5000 AS window_end_ms, count(*) AS n,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       count(*) FILTER (WHERE temperature < 32) AS alarms
FROM w GROUP BY sensor_id, window_start_ms"""

LIVE_EVENT_COUNTS_SQL = r"""
WITH f AS (SELECT string_split_regex(line, '[ \t\n\x0b\f\r]') AS f FROM event_lines),
s AS (SELECT f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS s FROM f WHERE regexp_full_match(f[2], '[+-]?[0-9]+')),
w AS (SELECT key, (s - ((s % 10) + 10) % 10) * 1000 AS window_start_ms FROM s
      WHERE s BETWEEN -9223372036854770 AND 9223372036854769)
SELECT key, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS count
FROM w GROUP BY key, window_start_ms"""
