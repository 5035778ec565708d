"""Control-stream gating: readings pass only while their key's gate is open.

Each switch ``(key, at, duration)`` opens the key's gate at ``at`` and
schedules a close at ``at + duration``; every scheduled close takes effect, so
a later switch does not extend an earlier one. The gate state at a reading is
the last open/close edge before it in time order, with edges at the same
millisecond applied close first, then open, then the reading.

On tables this is an as-of lookup within time buckets of about equal row count:
a gate that stays open into a bucket is opened anew at the bucket's start, so
each bucket of a key can be read on its own. Only the edges are scanned for that;
readings are moved once, and neither a hot key nor a long switch history lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import BUCKET, Carry, ordered_scan, scan_splits, scan_tasks, with_buckets

CLOSE, OPEN = 0, 1


def gate_edges(switches: DataFrame, key: str, at: str, duration: str, switch_id: str) -> DataFrame:
    """Open and close edges of valid switches (positive duration)."""
    valid = switches.where(F.col(duration).isNotNull() & (F.col(duration) > 0))
    opens = valid.select(F.col(key).alias("_key"), F.col(at).alias("_t"), F.lit(OPEN).alias("_kind"),
                         F.col(switch_id).cast("long").alias("_seq"), F.lit(True).alias("_state"))
    closes = valid.select(F.col(key).alias("_key"), (F.col(at) + F.col(duration)).alias("_t"),
                          F.lit(CLOSE).alias("_kind"), F.col(switch_id).cast("long").alias("_seq"),
                          F.lit(False).alias("_state"))
    return opens.unionByName(closes)


def gated(readings: DataFrame, switches: DataFrame, key: str = "sensor_id", ts: str = "ts_ms",
          switch_key: str = "sensor_id", switch_at: str = "switch_ms", duration: str = "duration_ms",
          switch_id: str = "switch_id", sample: DataFrame | None = None, distinct_rows: bool = False) -> DataFrame:
    """The readings (columns unchanged) whose key's gate is open at their time.
    Null keys never match a switch. With ``distinct_rows``, re-delivered
    copies of the readings that pass are dropped; those of switches change nothing."""
    splits = scan_splits(readings if sample is None else sample, ts)
    edges = gate_edges(switches.where(F.col(switch_key).isNotNull()), switch_key, switch_at, duration, switch_id)
    followed = ordered_scan(edges, ["_key"], ["_t", "_kind", "_seq"], [
        Carry("_was_open", "prev", F.col("_state")), Carry("_since", "prev", F.col("_t"))], splits=splits)
    spans = with_buckets(with_buckets(followed, "_t", splits=splits), "_since", splits=splits, name="_from")
    still_open = spans.where(F.col("_was_open") & (F.col("_from") < F.col(BUCKET))).select(
        F.col("_key").alias(key), F.lit(True).alias("_state"),
        F.explode(F.sequence(F.col("_from") + 1, F.col(BUCKET))).alias(BUCKET))

    rows = with_buckets(readings.where(F.col(ts).isNotNull() & F.col(key).isNotNull()), ts, splits=splits)
    switched = with_buckets(edges.select(F.col("_key").alias(key), F.col("_t").alias(ts), "_state"), ts, splits=splits)
    merged = (rows.unionByName(switched, allowMissingColumns=True)
              .unionByName(still_open, allowMissingColumns=True))
    # A gate that is still open comes first, without a time. At one time closes come first, then opens, then readings.
    so_far = (Window.partitionBy(BUCKET, key).orderBy(F.asc_nulls_first(ts), F.asc_nulls_last("_state"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passing = (merged.repartition(scan_tasks(readings, splits), BUCKET, key)
               .withColumn("_open", F.last("_state", ignorenulls=True).over(so_far))
               .where("_open AND _state IS NULL").select(*readings.columns, BUCKET))
    return (passing.distinct() if distinct_rows else passing).drop(BUCKET)
