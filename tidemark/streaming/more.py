"""Further stream forms: word counts, side outputs, late-row tagging and
redirecting, revised window counts, window joins, follow-up timers,
failed-login sequences and a JDBC upsert of the latest readings."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.parse import accepted_events
from tidemark.functions.text import split_whitespace
from tidemark.functions.time import to_timestamp_ms, window_start
from tidemark.operators.lateness import (
    counts_of_kept,
    is_late,
    revisions_with_lateness,
    window_closed,
    with_watermark_column,
)
from tidemark.session import fresh_location
from tidemark.streaming.runner import (
    batch_log_writer,
    is_directory,
    not_landed,
    read_latest,
    run_available,
    table_stream,
)
from tidemark.streaming.windows import HOUR_MS


def windowed_word_count_stream(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                               lateness: str = "10 seconds", location: str | None = None) -> DataFrame:
    """Word counts per tumbling window of arrival time over the socket lines
    read as a stream; a window is appended once the arrival watermark passes
    its end."""
    location = location or fresh_location(spark, "windowed_word_count_stream")
    lines = table_stream(spark, data_dir, "word_lines").withWatermark("received_ts", lateness)
    words = lines.select("received_ts", F.explode(split_whitespace("line")).alias("word"))
    counts = (words.groupBy("word", F.window("received_ts", f"{int(size_ms)} milliseconds"))
              .agg(F.count(F.lit(1)).alias("count")))
    out = counts.select("word", F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                        F.unix_millis(F.col("window.end")).alias("window_end_ms"), "count")
    run_available(out, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")


def running_word_count_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Running totals per word over the line stream: every micro-batch
    publishes the new total of each word it saw (update mode, idempotent
    batch log); the current table is the latest total per word."""
    location = location or fresh_location(spark, "running_word_count_stream")
    lines = table_stream(spark, data_dir, "word_lines")
    totals = (lines.select(F.explode(split_whitespace("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    log = f"{location}/totals"
    run_available(totals, f"{location}/checkpoint", output_mode="update", foreach_batch=batch_log_writer(log))
    return read_latest(spark, log, ["word"])


def freezing_alarm_stream(spark: SparkSession, data_dir: str, out_dir: str, threshold: float = 32.0,
                          location: str | None = None) -> None:
    """Every reading to ``out_dir/main`` and the freezing alarms to
    ``out_dir/alarm`` from one pass over each micro-batch (persisted while
    both outputs are written; replayed batches overwrite their folders)."""
    location = location or fresh_location(spark, "freezing_alarm_stream")
    readings = table_stream(spark, data_dir, "readings")

    def both(batch: DataFrame, batch_id: int) -> None:
        batch = not_landed(batch, f"{out_dir}/main", ["reading_id"], batch_id)
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{out_dir}/main/batch_id={batch_id}")
            (batch.where(F.col("temperature") < F.lit(float(threshold)))
             .select("reading_id", "sensor_id", "ts_ms", "temperature")
             .write.mode("overwrite").parquet(f"{out_dir}/alarm/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    run_available(readings, f"{location}/checkpoint", foreach_batch=both)


def _land_marked_lines(spark: SparkSession, data_dir: str, location: str, delay_ms: int,
                       max_files_per_trigger: int | None, land: Callable[[DataFrame, int], None]) -> None:
    """Hand each micro-batch of accepted event lines to ``land``, with the
    watermark ``wm_ms`` that held when each line arrived: the greatest time of
    the lines before it, in its own batch or an earlier one, less the delay.

    Each batch records its greatest time, so a restarted job goes on with the
    same watermark and a replayed batch gets the same one again."""
    peaks = f"{location}/peaks"
    events = accepted_events(table_stream(spark, data_dir, "event_lines", max_files_per_trigger),
                             keep=["line_id", "received_ts", "line"])

    def mark(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if is_directory(batch.sparkSession, peaks):
            before = batch.sparkSession.read.parquet(peaks).where(F.col("batch_id") < batch_id)
            earlier = before.agg(F.max("peak_ms") - F.lit(delay_ms)).first()[0]
        marked = with_watermark_column(batch, ["line_id"], "event_ms", delay_ms)
        marked = marked.withColumn("wm_ms", F.greatest("wm_ms", F.lit(earlier).cast("bigint"))).persist()
        try:
            land(marked, batch_id)
            (marked.agg(F.max("event_ms").alias("peak_ms")).write.mode("overwrite")
             .parquet(f"{peaks}/batch_id={batch_id}"))
        finally:
            marked.unpersist()

    run_available(events, f"{location}/checkpoint", foreach_batch=mark)


def late_row_split_stream(spark: SparkSession, data_dir: str, delay_ms: int = 1, location: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Tag each accepted event line late or on time against the watermark at
    its arrival, also within a micro-batch. Late notices land in
    ``location/output/batch_id=N/is_late=true``, the others beside them."""
    location = location or fresh_location(spark, "late_row_split_stream")

    def land(marked: DataFrame, batch_id: int) -> None:
        (marked.select("line_id", "key", "event_ms", "wm_ms", is_late().alias("is_late"))
         .write.mode("overwrite").partitionBy("is_late").parquet(f"{location}/output/batch_id={batch_id}"))

    _land_marked_lines(spark, data_dir, location, int(delay_ms), max_files_per_trigger, land)
    columns = "line_id bigint, key string, event_ms bigint, wm_ms bigint, is_late boolean"
    return spark.read.schema(columns).parquet(f"{location}/output").select("line_id", "key", "event_ms", "wm_ms", "is_late")


FIRE_SCHEMA = "key string, fire_ms bigint"


def _follow_up_timers(delay_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending = set(json.loads(state.get[0])) if state.exists else set()
        if not state.hasTimedOut:
            for pdf in batches:
                pending.update(int(t) + delay_ms for t in pdf["event_ms"].tolist())
        wm = state.getCurrentWatermarkMs()
        due = sorted(t for t in pending if t <= wm)
        pending.difference_update(due)
        if pending:
            state.update((json.dumps(sorted(pending)),))
            state.setTimeoutTimestamp(min(pending))
        else:
            state.remove()
        yield pd.DataFrame({"key": [key[0]] * len(due), "fire_ms": due})

    return step


def event_time_timer_stream(spark: SparkSession, data_dir: str, delay_ms: int = 10_000,
                            lateness: str = "5 seconds", location: str | None = None) -> DataFrame:
    """A follow-up per key ``delay_ms`` of event time after each line, fired
    when the watermark reaches it; equal timers of a key fire once. Timers
    still pending when a bounded run ends stay in the checkpointed state."""
    location = location or fresh_location(spark, "event_time_timer_stream")
    events = accepted_events(table_stream(spark, data_dir, "event_lines"), keep=["line_id"])
    timed = events.withColumn("event_ts", to_timestamp_ms(F.col("event_ms"))).withWatermark("event_ts", lateness)
    fired = timed.groupBy("key").applyInPandasWithState(
        _follow_up_timers(int(delay_ms)), FIRE_SCHEMA, "timers string", "append",
        GroupStateTimeout.EventTimeTimeout)
    run_available(fired, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")


MATCH_SCHEMA = ("user_id string, first_login_id bigint, second_login_id bigint, third_login_id bigint, "
                "first_ip string, second_ip string, third_ip string, first_ms bigint, last_ms bigint")


def _fail_sequences(within_ms: int, steps: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        recent = json.loads(state.get[0]) if state.exists else []
        rows = pd.concat(list(batches)).sort_values(["event_ms", "login_id"])
        out = []
        for lid, kind, ip, ms in zip(rows["login_id"].tolist(), rows["event_type"].tolist(),
                                     rows["ip"].tolist(), rows["event_ms"].tolist()):
            recent = (recent + [[int(lid), kind, ip, int(ms)]])[-steps:]
            if len(recent) == steps and all(e[1] == "fail" for e in recent) \
                    and recent[-1][3] - recent[0][3] < within_ms:
                out.append((key[0], *[e[0] for e in recent], *[e[2] for e in recent],
                            recent[0][3], recent[-1][3]))
        state.update((json.dumps(recent),))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in MATCH_SCHEMA.split(", ")])

    return step


def login_fail_sequence_stream(spark: SparkSession, data_dir: str, within_ms: int = 10_000,
                               location: str | None = None) -> DataFrame:
    """Three adjacent failed logins within 10 s per user, over the login
    stream: each user's state holds only the last two events. Events are
    taken in arrival order across micro-batches and in time order within
    one."""
    location = location or fresh_location(spark, "login_fail_sequence_stream")
    logins = table_stream(spark, data_dir, "login_events")
    timed = (logins.withColumn("event_ts", to_timestamp_ms(F.col("event_ms"))).withWatermark("event_ts", "10 minutes")
             .dropDuplicates(["login_id", "event_ts"]))
    matches = timed.groupBy("user_id").applyInPandasWithState(
        _fail_sequences(int(within_ms), 3), MATCH_SCHEMA, "recent string", "append",
        GroupStateTimeout.NoTimeout)
    run_available(matches, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")


def window_join_stream(spark: SparkSession, data_dir: str, size_ms: int = 10_000, lateness: str = "30 minutes",
                       location: str | None = None) -> DataFrame:
    """Clicks paired with the same user's browses in the same tumbling window,
    from two action streams. Joining on the window keeps the join state
    bounded: the watermark closes windows and their buffered rows go."""
    location = location or fresh_location(spark, "window_join_stream")
    actions = table_stream(spark, data_dir, "user_actions")

    def side(action: str, prefix: str) -> DataFrame:
        timed = (actions.where(F.col("action") == action)
                 .withColumn("event_ts", to_timestamp_ms(F.col("ts_ms"))).withWatermark("event_ts", lateness)
                 .dropDuplicates(["action_id", "event_ts"]))
        return timed.select(F.col("action_id").alias(f"{prefix}_id"), F.col("user_id").alias(f"{prefix}_user"),
                            F.window("event_ts", f"{int(size_ms)} milliseconds").alias(f"{prefix}_window"))

    clicks, browses = side("click", "click"), side("browse", "browse")
    pairs = clicks.join(browses, (F.col("click_user") == F.col("browse_user"))
                        & (F.col("click_window") == F.col("browse_window")), "inner")
    out = pairs.select("click_id", "browse_id", F.col("click_user").alias("user_id"),
                       F.unix_millis(F.col("click_window.start")).alias("window_start_ms"))
    run_available(out, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.parquet(f"{location}/output")


def late_window_update_stream(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                              delay_ms: int = 5000, lateness_ms: int = 5000, location: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts per key and window, revised by each line that comes within the
    allowed lateness after the window fired.

    Each micro-batch lands its lines by the hour of their window, then counts
    the windows of the touched hours anew and replaces them, so the table
    holds the whole revision history whatever the cut into batches."""
    location = location or fresh_location(spark, "late_window_update_stream")
    landed, target = f"{location}/landed", f"{location}/revisions"

    def hour(start: Column) -> Column:
        return F.floor(start / F.lit(HOUR_MS)).alias("hour")

    def land(marked: DataFrame, batch_id: int) -> None:
        rows = marked.select("line_id", "key", "event_ms", "wm_ms", hour(window_start("event_ms", size_ms)))
        rows.write.mode("overwrite").partitionBy("hour").parquet(f"{landed}/batch_id={batch_id}")
        touched = [r["hour"] for r in rows.select("hour").distinct().collect()]
        every = marked.sparkSession.read.schema(rows.schema).parquet(landed).where(F.col("hour").isin(touched))
        revised = revisions_with_lateness(every, ["key"], "event_ms", "wm_ms", ["line_id"], size_ms, lateness_ms)
        (revised.select("*", hour(F.col("window_start_ms"))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(target))

    _land_marked_lines(spark, data_dir, location, int(delay_ms), max_files_per_trigger, land)
    return spark.read.parquet(target).drop("hour")


def late_window_redirect_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                size_ms: int = 10_000, delay_ms: int = 1, location: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Route each event line, intact with its id, to ``out_dir/late`` when its
    window had already closed under the watermark at its arrival, else to
    ``out_dir/kept``; returns the per-key window counts of the kept lines."""
    location = location or fresh_location(spark, "late_window_redirect_stream")
    out_dir = out_dir or f"{location}/routed"

    def land(marked: DataFrame, batch_id: int) -> None:
        closed = window_closed("event_ms", "wm_ms", size_ms)
        for name, part in (("late", closed), ("kept", ~closed)):
            marked.where(part).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")

    _land_marked_lines(spark, data_dir, location, int(delay_ms), max_files_per_trigger, land)
    return counts_of_kept(spark.read.parquet(f"{out_dir}/kept"), ["key"], "event_ms", "wm_ms", size_ms)


def upsert_latest_stream(spark: SparkSession, data_dir: str, url: str, table: str = "temperatures",
                         properties: dict | None = None, location: str | None = None) -> None:
    """Keep a JDBC table of each sensor's last delivered temperature up to date
    from the readings stream: every micro-batch reduces to one row per sensor,
    and the newest of all batches so far is merged through a staging table, so
    neither replays nor old re-deliveries change anything."""
    from tidemark.sinks import jdbc

    location = location or fresh_location(spark, "upsert_latest_stream")
    readings = table_stream(spark, data_dir, "readings").where(F.col("sensor_id").isNotNull())

    log = f"{location}/newest"

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = F.max(F.struct("reading_id", "temperature")).alias("newest")
        batch.groupBy("sensor_id").agg(newest).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        landed = batch.sparkSession.read.parquet(log)
        touched = landed.where(F.col("batch_id") == batch_id).select("sensor_id")
        latest = (landed.join(touched, "sensor_id", "left_semi").groupBy("sensor_id")
                  .agg(F.max("newest").alias("newest")).select("sensor_id", F.col("newest.temperature").alias("temp")))
        jdbc.upsert(latest.select(F.col("sensor_id").alias("sensor"), "temp"), url, table, ["sensor"],
                    properties, column_types="sensor VARCHAR(256)")

    run_available(readings, f"{location}/checkpoint", foreach_batch=merge)
