"""Jobs over keyed event lines (``<key> <epoch seconds>``) received on a socket.

Lines are parsed once (:func:`tidemark.functions.parse.event_line_fields`);
malformed lines go to a rejects output and are otherwise ignored. Arrival
order is ``line_id``. Watermarks are the running maximum of event time in
arrival order minus a delay, computed by the distributed ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import accepted_events, parse_event_lines as parse_lines
from tidemark.functions.time import epoch_ms
from tidemark.operators import lateness as L
from tidemark.sources import tables


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.event_lines(spark, data_dir)
    return accepted_events(lines, keep=["line_id", "received_ts", "line"])


def _with_wm(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    return L.with_watermark_column(_accepted(spark, data_dir), ["line_id"], "event_ms", delay_ms,
                                   sample=tables.event_lines(spark, data_dir))


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parsed key and event time, or ``accepted = false``."""
    lines = tables.event_lines(spark, data_dir)
    return parse_lines(lines, keep=["line_id"])


def parse_event_lines_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write accepted lines to ``out_dir/events`` and rejected lines, intact
    with their id, to ``out_dir/rejects``, from one pass over the input."""
    parsed = parse_lines(tables.event_lines(spark, data_dir))
    tagged = parsed.withColumn("output", F.when(F.col("accepted"), "events").otherwise("rejects"))
    tagged.write.mode("overwrite").partitionBy("output").parquet(out_dir)


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness audit under ascending timestamps: watermark = max time - 1 ms."""
    df = _with_wm(spark, data_dir, 1)
    return df.select("line_id", "key", "event_ms", "wm_ms", L.is_late().alias("is_late"))


def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Lateness audit under a bounded-disorder watermark (default 5 s)."""
    df = _with_wm(spark, data_dir, delay_ms)
    return df.select("line_id", "key", "event_ms", "wm_ms", L.is_late().alias("is_late"))


def late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted line flagged late when behind the ascending watermark."""
    df = _with_wm(spark, data_dir, 1)
    return df.select("line_id", "key", "event_ms", L.is_late().alias("is_late"))


def late_row_split_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write on-time lines to ``out_dir/output=on_time`` and late notices to
    ``out_dir/output=late``."""
    df = late_row_split(spark, data_dir)
    df = df.withColumn("output", F.when(F.col("is_late"), "late").otherwise("on_time"))
    df.write.mode("overwrite").partitionBy("output").parquet(out_dir)


def event_time_window_count(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                            delay_ms: int = 5000) -> DataFrame:
    """Count per key per 10 s window of the lines that arrived before the
    5 s bounded watermark closed their window; later lines are dropped."""
    df = _with_wm(spark, data_dir, delay_ms)
    return L.counts_of_kept(df, ["key"], "event_ms", "wm_ms", size_ms)


def late_window_redirect(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Count per key per 10 s window; lines whose window had already closed
    (ascending watermark) are redirected instead of counted."""
    df = _with_wm(spark, data_dir, 1)
    return L.counts_of_kept(df, ["key"], "event_ms", "wm_ms", size_ms)


def late_window_redirect_outputs(spark: SparkSession, data_dir: str, out_dir: str,
                                 size_ms: int = 10000) -> None:
    """Write the counts to ``out_dir/counts`` and the redirected lines,
    intact with ``line_id``, to ``out_dir/late``."""
    df = _with_wm(spark, data_dir, 1).persist()
    try:
        L.counts_of_kept(df, ["key"], "event_ms", "wm_ms", size_ms).write.mode("overwrite").parquet(
            f"{out_dir}/counts")
        (df.where(L.window_closed("event_ms", "wm_ms", size_ms))
         .select("line_id", "received_ts", "line", "key", "event_ms")
         .write.mode("overwrite").parquet(f"{out_dir}/late"))
    finally:
        df.unpersist()


def late_window_update(spark: SparkSession, data_dir: str, size_ms: int = 5000,
                       delay_ms: int = 5000, lateness_ms: int = 5000) -> DataFrame:
    """Per key and 5 s window: a first count, then a revised count for each
    line that arrives within the allowed lateness after the window fired."""
    df = _with_wm(spark, data_dir, delay_ms)
    return L.revisions_with_lateness(df, ["key"], "event_ms", "wm_ms", ["line_id"],
                                     size_ms, lateness_ms)


def watermark_periodic(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                       delay_ms: int = 10000, period_ms: int = 60000) -> DataFrame:
    """Count per key per 10 s window under a watermark of max time - 10 s that
    is refreshed only once per 60 s of arrival time."""
    df = _accepted(spark, data_dir).withColumn("_arrival_ms", epoch_ms("received_ts"))
    df = L.periodic_watermark(df, "_arrival_ms", "event_ms", delay_ms, period_ms)
    return L.counts_of_kept(df, ["key"], "event_ms", "wm_ms", size_ms)


def early_window_results(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                         tick_ms: int = 1000) -> DataFrame:
    """Early cumulative counts per key and 10 s window at each whole second
    with new lines, then one final count at the window end."""
    return L.early_and_final_counts(_accepted(spark, data_dir), ["key"], "event_ms", size_ms, tick_ms)


def event_time_timer(spark: SparkSession, data_dir: str, delay_ms: int = 10000) -> DataFrame:
    """A follow-up 10 s of event time after each keyed line; equal timers fire once."""
    df = _accepted(spark, data_dir)
    return df.select("key", (F.col("event_ms") + F.lit(int(delay_ms))).alias("fire_ms")).distinct()


def processing_time_timer(spark: SparkSession, data_dir: str, delay_ms: int = 10000) -> DataFrame:
    """A follow-up 10 s after each keyed line arrives, by the arrival clock."""
    df = _accepted(spark, data_dir)
    fire = epoch_ms("received_ts") + F.lit(int(delay_ms))
    return df.select("key", fire.alias("fire_ms")).distinct()


# DuckDB statements of the results (the tests compare the jobs with them).
_WS_CLASS = r"[ \t\n\x0B\f\r]"

EVENT_LINE_FIELDS_SQL = f"""
SELECT line_id, received_ts,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, '{_WS_CLASS}+$', '') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(line, '{_WS_CLASS}+$', ''), '{_WS_CLASS}')
       END AS fields
FROM event_lines"""

PARSE_EVENT_LINES_SQL = f"""
WITH f AS ({EVENT_LINE_FIELDS_SQL}),
g AS (SELECT line_id, fields,
             CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
                  THEN TRY_CAST(fields[2] AS BIGINT) END AS sec FROM f),
h AS (SELECT line_id, fields, sec,
             coalesce(sec IS NOT NULL AND abs(sec) <= 9223372036854775, false) AS accepted FROM g)
SELECT line_id, CASE WHEN accepted THEN fields[1] END AS key,
       CASE WHEN accepted THEN sec * 1000 END AS event_ms, accepted
FROM h"""

ACCEPTED_EVENTS_SQL = f"""
SELECT p.line_id, e.received_ts, p.key, p.event_ms
FROM ({PARSE_EVENT_LINES_SQL}) p JOIN event_lines e USING (line_id) WHERE p.accepted"""


def _wm_sql(delay_ms: int) -> str:
    return f"""
SELECT *, max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - {delay_ms} AS wm_ms
FROM ({ACCEPTED_EVENTS_SQL})"""


WATERMARK_ASCENDING_SQL = f"""
SELECT line_id, key, event_ms, wm_ms, coalesce(event_ms < wm_ms, false) AS is_late FROM ({_wm_sql(1)})"""

WATERMARK_BOUNDED_SQL = f"""
SELECT line_id, key, event_ms, wm_ms, coalesce(event_ms < wm_ms, false) AS is_late FROM ({_wm_sql(5000)})"""

LATE_ROW_SPLIT_SQL = f"""
SELECT line_id, key, event_ms, coalesce(event_ms < wm_ms, false) AS is_late FROM ({_wm_sql(1)})"""


def _kept_counts_sql(source: str, size_ms: int) -> str:
    return f"""
WITH w AS (SELECT key, event_ms - ((event_ms % {size_ms}) + {size_ms}) % {size_ms} AS window_start_ms, wm_ms
           FROM ({source}))
SELECT key, window_start_ms, window_start_ms + {size_ms} AS window_end_ms, count(*) AS count
FROM w WHERE NOT coalesce(window_start_ms + {size_ms} - 1 <= wm_ms, false)
GROUP BY key, window_start_ms"""


EVENT_TIME_WINDOW_COUNT_SQL = _kept_counts_sql(_wm_sql(5000), 10000)
LATE_WINDOW_REDIRECT_SQL = _kept_counts_sql(_wm_sql(1), 10000)

WATERMARK_PERIODIC_SQL = _kept_counts_sql(f"""
WITH a AS (SELECT *, (epoch_us(received_ts) // 1000) - ((epoch_us(received_ts) // 1000) % 60000) AS period
           FROM ({ACCEPTED_EVENTS_SQL})),
p AS (SELECT period, max(max(event_ms)) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 10000 AS wm_ms
      FROM a GROUP BY period)
SELECT a.key, a.event_ms, p.wm_ms FROM a JOIN p USING (period)""", 10000)

LATE_WINDOW_UPDATE_SQL = f"""
WITH w AS (SELECT line_id, key, event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start_ms, wm_ms
           FROM ({_wm_sql(5000)})),
s AS (SELECT *, CASE WHEN wm_ms IS NULL OR wm_ms < window_start_ms + 4999 THEN 'on_time'
                     WHEN wm_ms < window_start_ms + 4999 + 5000 THEN 'tolerated'
                     ELSE 'dropped' END AS status FROM w),
f AS (SELECT key, window_start_ms, count(*) AS n0 FROM s WHERE status = 'on_time' GROUP BY ALL),
t AS (SELECT key, window_start_ms,
             row_number() OVER (PARTITION BY key, window_start_ms ORDER BY line_id) AS r
      FROM s WHERE status = 'tolerated'),
u AS (SELECT key, window_start_ms, 0 AS revision, n0 AS count FROM f
      UNION ALL
      SELECT t.key, t.window_start_ms,
             CASE WHEN coalesce(f.n0, 0) > 0 THEN r ELSE r - 1 END, coalesce(f.n0, 0) + r
      FROM t LEFT JOIN f USING (key, window_start_ms))
SELECT key, window_start_ms, window_start_ms + 5000 AS window_end_ms, CAST(revision AS INTEGER) AS revision,
       CAST(count AS BIGINT) AS count, revision > 0 AS is_update
FROM u"""

EARLY_WINDOW_RESULTS_SQL = f"""
WITH a AS (SELECT key, event_ms - ((event_ms % 10000) + 10000) % 10000 AS window_start_ms,
                  event_ms - ((event_ms % 1000) + 1000) % 1000 + 1000 AS emit_ms
           FROM ({ACCEPTED_EVENTS_SQL})),
t AS (SELECT key, window_start_ms, emit_ms, count(*) AS c FROM a GROUP BY ALL),
c AS (SELECT *, sum(c) OVER (PARTITION BY key, window_start_ms ORDER BY emit_ms) AS cum FROM t)
SELECT key, window_start_ms, emit_ms, false AS is_final, CAST(cum AS BIGINT) AS count
FROM c WHERE emit_ms < window_start_ms + 10000
UNION ALL
SELECT key, window_start_ms, window_start_ms + 10000, true, CAST(sum(c) AS BIGINT) FROM t GROUP BY key, window_start_ms"""

EVENT_TIME_TIMER_SQL = f"""
SELECT DISTINCT key, event_ms + 10000 AS fire_ms FROM ({ACCEPTED_EVENTS_SQL})"""

PROCESSING_TIME_TIMER_SQL = f"""
SELECT DISTINCT key, epoch_us(received_ts) // 1000 + 10000 AS fire_ms FROM ({ACCEPTED_EVENTS_SQL})"""
