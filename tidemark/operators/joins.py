"""Event-time joins: interval (band) joins, tumbling-window joins, and band
counts that never build the pairs.

A band join on ``key`` alone compares every left row of a key with every
right row of the key, which for an active key is quadratic. Here both sides
also carry a time bucket as part of the equi-join key: the right row sits in
the bucket of its time, the left row is repeated for each bucket its band
overlaps (two when the bucket is as wide as the band). Only rows that can
match meet in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.operators.scan import Carry, ordered_scan, scan_splits


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  right_ts: str, lower_ms: int, upper_ms: int,
                  bucket_ms: int | None = None) -> DataFrame:
    """Pairs with equal non-null ``keys`` and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (both ends inclusive).

    Column names of the two sides must not collide except for ``keys``."""
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    b = int(bucket_ms or max(upper_ms - lower_ms, 1))
    lt, rt = F.col(left_ts), F.col(right_ts)
    lo = window_start(lt + F.lit(int(lower_ms)), b)
    hi = window_start(lt + F.lit(int(upper_ms)), b)
    l2 = left.withColumn("_band_bucket", F.explode(F.sequence(lo, hi, F.lit(b))))
    r2 = right.withColumn("_band_bucket", window_start(rt, b))
    cond = [F.col("_l._band_bucket") == F.col("_r._band_bucket")]
    cond += [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    cond += [F.col(f"_r.{right_ts}") >= F.col(f"_l.{left_ts}") + F.lit(int(lower_ms)),
             F.col(f"_r.{right_ts}") <= F.col(f"_l.{left_ts}") + F.lit(int(upper_ms))]
    joined = l2.alias("_l").join(r2.alias("_r"), cond, "inner")
    left_cols = [F.col(f"_l.{c}").alias(c) for c in left.columns]
    right_cols = [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(*left_cols, *right_cols)


def window_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                right_ts: str, size_ms: int) -> DataFrame:
    """All pairs with equal non-null ``keys`` inside the same tumbling window
    ``[start, start + size)``; adds ``window_start_ms``."""
    l2 = left.withColumn("window_start_ms", window_start(F.col(left_ts), size_ms))
    r2 = right.withColumn("window_start_ms", window_start(F.col(right_ts), size_ms))
    on = [*keys, "window_start_ms"]
    return l2.join(r2, on, "inner")


def band_counts(left: DataFrame, right: DataFrame, key: str, left_id: str, left_ts: str,
                right_ts: str, lower_ms: int, upper_ms: int, name: str = "matches",
                sample: DataFrame | None = None) -> DataFrame:
    """For every left row, how many right rows share its non-null ``key`` with
    ``left_ts + lower <= right_ts <= left_ts + upper``; zero included.

    Computed without pairs: each left row becomes two probes, at the band's
    upper end (after right rows of the same time) and just before its lower
    end (before right rows of the same time); a running count of right rows
    per key, taken by the ordered scan, gives the count at each probe, and
    the band holds their difference. Cost is linear in the rows whatever the
    density of matches."""
    r = (right.where(F.col(key).isNotNull())
         .select(F.col(key).alias("_key"), F.col(right_ts).alias("_t"), F.lit(1).alias("_kind"),
                 F.lit(None).cast(left.schema[left_id].dataType).alias("_probe"),
                 F.lit(0).alias("_sign")))
    base = left.select(F.col(key).alias("_key"), F.col(left_id).alias("_probe"), F.col(left_ts).alias("_lt"))
    upper = base.select("_key", (F.col("_lt") + F.lit(int(upper_ms))).alias("_t"), F.lit(2).alias("_kind"),
                        "_probe", F.lit(1).alias("_sign"))
    lower = base.select("_key", (F.col("_lt") + F.lit(int(lower_ms))).alias("_t"), F.lit(0).alias("_kind"),
                        "_probe", F.lit(-1).alias("_sign"))
    events = r.unionByName(upper).unionByName(lower).withColumn(
        "_seq", F.coalesce(F.col("_probe").cast("long"), F.lit(0)))
    splits = scan_splits(sample, right_ts) if sample is not None else None
    scanned = ordered_scan(events, ["_key"], ["_t", "_kind", "_seq"],
                           [Carry("_seen", "sum", (F.col("_kind") == 1).cast("long"), inclusive=True)],
                           splits=splits)
    per_probe = (scanned.where(F.col("_kind") != 1)
                 .groupBy("_probe").agg(F.sum(F.col("_sign") * F.col("_seen")).alias(name)))
    return left.join(per_probe, left[left_id] == per_probe["_probe"], "left").select(
        *[left[c] for c in left.columns], F.coalesce(per_probe[name], F.lit(0)).cast("long").alias(name))
