"""Watermarks and lateness on tables.

A stream's watermark is a running maximum of event time, shared by all keys
and taken in arrival order. On a table of arrivals it is therefore an ordered
scan: each row sees the greatest event time among rows that arrived before
it, minus the tolerated delay (null for the very first row). The scan is the
bucketed one of :mod:`tidemark.operators.scan`, so the global order never
funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.operators.scan import Carry, ordered_scan


def with_watermark_column(df: DataFrame, arrival_order: list[str], event_ms: str,
                          delay_ms: int, name: str = "wm_ms",
                          buckets: int | None = None, sample: DataFrame | None = None,
                          distinct_rows: bool = False) -> DataFrame:
    """Add ``name`` = greatest ``event_ms`` among rows earlier in
    ``arrival_order``, minus ``delay_ms``; null for the first row."""
    scanned = ordered_scan(df, [], arrival_order, [Carry("_seen_max", "max", F.col(event_ms))],
                           buckets=buckets, sample=sample, distinct_rows=distinct_rows)
    return scanned.withColumn(name, F.col("_seen_max") - F.lit(int(delay_ms))).drop("_seen_max")


def is_late(event_ms: str = "event_ms", wm: str = "wm_ms") -> Column:
    """Strictly behind the watermark; never late before a watermark exists."""
    return F.coalesce(F.col(event_ms) < F.col(wm), F.lit(False))


def window_closed(event_ms: str, wm: str, size_ms: int) -> Column:
    """The row's window ``[start, start + size)`` has fired: ``end - 1 <= wm``."""
    end = window_start(F.col(event_ms), size_ms) + F.lit(size_ms)
    return F.coalesce(end - F.lit(1) <= F.col(wm), F.lit(False))


def counts_of_kept(df: DataFrame, keys: list[str], event_ms: str, wm: str,
                   size_ms: int) -> DataFrame:
    """Count per key and window of the rows whose window was still open when
    they arrived, with the window bounds."""
    kept = df.where(~window_closed(event_ms, wm, size_ms))
    start = window_start(F.col(event_ms), size_ms)
    return (kept.groupBy(*keys, start.alias("window_start_ms")).agg(F.count(F.lit(1)).alias("count"))
            .select(*keys, "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "count"))


def periodic_watermark(df: DataFrame, arrival_ts_ms: str, event_ms: str, delay_ms: int,
                       period_ms: int, name: str = "wm_ms") -> DataFrame:
    """Watermark refreshed once per ``period_ms`` of arrival time: a row sees
    the greatest event time among rows in strictly earlier arrival periods,
    minus the delay. The rows are first reduced to one per period, so the
    window over all periods is as long as the feed lasted, not as it is dense."""
    df = df.withColumn("_period", window_start(F.col(arrival_ts_ms), period_ms))
    per_period = df.groupBy("_period").agg(F.max(event_ms).alias("_period_max"))
    earlier = Window.orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_period.select("_period", (F.max("_period_max").over(earlier) - F.lit(int(delay_ms))).alias(name))
    return df.join(marks, "_period", "left").drop("_period")


def revisions_with_lateness(df: DataFrame, keys: list[str], event_ms: str, wm: str,
                            arrival_order: list[str], size_ms: int,
                            lateness_ms: int) -> DataFrame:
    """First count per key and window, then one revised count per tolerated
    late row.

    A row is on time while its window has not fired (``wm < end - 1``),
    tolerated while ``end - 1 <= wm < end - 1 + lateness``, dropped after.
    Revision 0 counts the on-time rows; each tolerated row, in arrival order,
    adds the next revision, counting itself. A window whose first row is a
    tolerated one starts at revision 0.
    """
    start = window_start(F.col(event_ms), size_ms)
    e = start + F.lit(size_ms - 1)
    w = F.col(wm)
    status = (F.when(w.isNull() | (w < e), F.lit("on_time"))
              .when(w < e + F.lit(int(lateness_ms)), F.lit("tolerated"))
              .otherwise(F.lit("dropped")))
    tagged = df.select(*keys, *arrival_order, start.alias("window_start_ms"), status.alias("_status"))

    first = (tagged.where(F.col("_status") == "on_time")
             .groupBy(*keys, "window_start_ms").agg(F.count(F.lit(1)).alias("_n0")))
    late = tagged.where(F.col("_status") == "tolerated")
    rank = F.row_number().over(Window.partitionBy(*keys, "window_start_ms").orderBy(*arrival_order))
    late = late.withColumn("_r", rank).join(first, [*keys, "window_start_ms"], "left")
    n0 = F.coalesce(F.col("_n0"), F.lit(0))
    revision = F.when(n0 > 0, F.col("_r")).otherwise(F.col("_r") - 1)
    updates = late.select(*keys, "window_start_ms", revision.cast("int").alias("revision"),
                          (n0 + F.col("_r")).alias("count"))
    firsts = first.select(*keys, "window_start_ms", F.lit(0).alias("revision"),
                          F.col("_n0").alias("count"))
    out = firsts.unionByName(updates)
    return out.select(*keys, "window_start_ms",
                      (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                      "revision", "count", (F.col("revision") > 0).alias("is_update"))


def early_and_final_counts(df: DataFrame, keys: list[str], event_ms: str, size_ms: int,
                           tick_ms: int = 1000) -> DataFrame:
    """Cumulative counts of each window at every tick boundary that follows
    a row (``floor(t / tick) * tick + tick``) and ends before the window does,
    then one final count at the window end.

    One pass: rows are counted per tick, a window over each (key, window)'s
    ticks (at most size / tick rows) gives the running and total counts, and
    each tick row emits its early row and, for the last tick, the final row."""
    start = window_start(F.col(event_ms), size_ms)
    tick = window_start(F.col(event_ms), tick_ms) + F.lit(tick_ms)
    per_tick = (df.groupBy(*keys, start.alias("window_start_ms"), tick.alias("_tick"))
                .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "window_start_ms").orderBy("_tick")
    end = F.col("window_start_ms") + F.lit(size_ms)
    framed = per_tick.select(
        *keys, "window_start_ms", "_tick",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
        F.lead("_tick").over(w).isNull().alias("_last"))
    early = F.struct(F.col("_tick").alias("emit_ms"), F.lit(False).alias("is_final"), F.col("_cum").alias("count"))
    final = F.struct(end.alias("emit_ms"), F.lit(True).alias("is_final"), F.col("_total").alias("count"))
    rows = F.filter(F.array(F.when(F.col("_tick") < end, early), F.when(F.col("_last"), final)),
                    lambda r: r.isNotNull())
    return framed.select(*keys, "window_start_ms", F.explode(rows).alias("_r")).select(
        *keys, "window_start_ms", "_r.emit_ms", "_r.is_final", "_r.count")
