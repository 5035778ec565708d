"""Timer-driven alerts and reports on tables.

Each deadline here depends on the one before it (a timer is armed only
when none is pending), which no window or aggregate expresses. The work is
split with the distributed ordered scan, and the chain steps run as streamed
per-piece processes (:func:`tidemark.operators.udfs.keyed_process`):

* :func:`deadline_chain`, the self-re-arming timer, cuts time into chunks
  that are linked only by the one deadline pending at their boundary. Each
  chunk's map from entering to leaving deadline is computed in parallel
  (chains from different entries converge, so the map is a few intervals),
  a walk over the small maps fixes the true entering deadlines, and a
  second parallel pass emits the reports;
* periodic reports are that chain over a sensor's readings;
* rising alerts are the same chain with kinds: a rise arms, a fall cancels.

Ties follow the rule "a deadline at ``t`` fires before readings stamped
``t``", and at the end of a table every pending deadline fires.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.operators.scan import Carry, key_stand_in, ordered_scan, scan_splits, scan_tasks
from tidemark.operators.udfs import KeyedProcessor, keyed_process

# Row kinds of a deadline chain: arm a deadline, leave it, cancel it, cancel it and arm a new one.
ARM, NEUTRAL, CANCEL, REARM = 1, 0, -1, 2


def rising_alerts(df: DataFrame, key: str, ts: str, value: str, tiebreak: str,
                  hold_ms: int = 1000, zero_resets: bool = False,
                  sample: DataFrame | None = None, chunk_periods: int = 256,
                  distinct_rows: bool = False) -> DataFrame:
    """Alert times ``(key, alert_ms)`` of the rising-value timer.

    Per key, in (``ts``, ``tiebreak``) order, a strict rise over the previous
    value arms a deadline ``ts + hold`` if none is pending, a strict fall
    cancels it, an equal value changes nothing; a pending deadline fires
    before any row stamped at or after it. With ``zero_resets`` a previous
    value of exactly 0.0 counts as "no previous value" and cancels, as a
    zero-initialised state would."""
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_t"), F.col(tiebreak).alias("_tb"), F.col(value).alias("_v"))
    splits = scan_splits(sample if sample is not None else df, ts)
    with_prev = ordered_scan(rows, ["_key"], ["_t", "_tb"], [Carry("_prev", "prev", F.col("_v"))],
                             splits=splits, distinct_rows=distinct_rows)
    prev, v = F.col("_prev"), F.col("_v")
    if zero_resets:
        fall = prev.isNotNull() & ((prev == 0.0) | (v < prev))
        rise = prev.isNotNull() & (prev != 0.0) & (v > prev)
    else:
        fall = F.coalesce(v < prev, F.lit(False))
        rise = F.coalesce(v > prev, F.lit(False))
    # Rises arm the timer, falls cancel it; equal values change nothing and
    # are left out, as a deadline fires at its own time whatever row follows.
    kind = F.when(rise, F.lit(ARM)).when(fall, F.lit(CANCEL))
    marked = with_prev.select("_key", "_t", "_tb", kind.alias("_kind")).where(F.col("_kind").isNotNull())
    key_type = df.schema[key].dataType.simpleString()
    chain = deadline_chain(marked, ["_key"], f"_key {key_type}", hold_ms, splits, chunk_periods,
                           with_counts=False)
    return chain.select(F.col("_key").alias(key), F.col("report_ms").alias("alert_ms"))


class _ChunkMap(KeyedProcessor):
    """First pass over one time chunk of a key: for every deadline the chunk
    can be entered with, the deadline (or nothing) it is left with.

    Rows arm a deadline when none is pending (``ARM``), cancel the pending
    one (``CANCEL``) or replace it (``REARM``); any row at or after a pending
    deadline fires it first. There is one row per millisecond, so a chunk is
    no longer than its time span, however dense the readings are.
    Starting with nothing pending at row ``i``, the state the chunk is left
    in follows from pointers to the next row past the deadline and the next
    cancelling row. An entering deadline ``D`` only matters through the first
    row at or after it; entering deadlines lie below the chunk start plus one
    period, so only rows of that first period are candidates, and the map is
    kept as intervals of ``D`` with one leaving state each."""

    def __init__(self, period_ms: int, chunk_ms: int):
        self.period, self.chunk = period_ms, chunk_ms

    def start(self, key):
        self.ts, self.kind, self.total = [], [], 0

    def process(self, key, rows):
        self.ts.extend(rows["_t"].tolist())
        self.kind.extend(rows["_kind"].tolist())
        self.total = int(rows["_idx"][-1] + rows["_n"][-1])
        return ()

    def finish(self, key):
        t = np.asarray(self.ts, dtype=np.int64)
        kind = self.kind
        m = len(t)
        nxt = np.searchsorted(t, t + self.period, side="left").tolist()
        cancel_at = [m] * (m + 1)
        for i in range(m - 1, -1, -1):
            cancel_at[i] = i if kind[i] in (CANCEL, REARM) else cancel_at[i + 1]
        leave = [None] * (m + 1)
        for i in range(m - 1, -1, -1):
            if kind[i] in (ARM, REARM):
                k, c = nxt[i], cancel_at[i + 1]
                if k < m and k <= c:
                    leave[i] = leave[k]
                elif c < m:
                    leave[i] = leave[c]
                else:
                    leave[i] = int(t[i]) + self.period
            else:
                leave[i] = leave[i + 1]
        first_cancel = cancel_at[0]
        chunk_start = int(key[-1])
        candidates = int(np.searchsorted(t, chunk_start + self.period, side="left"))
        passing = 1 if first_cancel < m else 0
        common = (chunk_start, int(t[-1]), leave[0], passing, leave[first_cancel] if passing else None)
        out, lower = [], None
        for j in range(min(candidates + 1, m)):
            state = leave[first_cancel] if first_cancel < j else leave[j]
            upper = int(t[j])
            if out and out[-1][-3] == state:
                out[-1] = out[-1][:-4] + (upper, state, out[-1][-2], out[-1][-1])
            else:
                out.append((*key[:-1], *common, lower, upper, state, self.total, m))
            lower = upper
        return out


class _Stitch(KeyedProcessor):
    """Walks a key's chunk maps in time order to find the deadline each chunk
    is really entered with, and the deadline pending at the end of input."""

    def start(self, key):
        self.pending = None
        self.chunk = None
        self.total = 0
        self.entries = []

    def _close_chunk(self):
        if self.chunk is None:
            return
        cid, last_t, from_none, cancels, after_cancel, intervals, total = self.chunk
        self.entries.append((*self.key, cid, self.pending, None, None))
        d = self.pending
        if d is None:
            self.pending = from_none
        elif d > last_t:
            if cancels:
                self.pending = after_cancel
        else:
            for lo, hi, state in intervals:
                if (lo is None or d > lo) and d <= hi:
                    self.pending = state
                    break
        self.total = total
        self.chunk = None

    def process(self, key, rows):
        self.key = key
        cols = ["_chunk", "_last_t", "_from_none", "_cancels", "_after_cancel", "_lower", "_upper",
                "_leave", "_total"]
        for cid, last_t, from_none, cancels, after_cancel, lo, hi, state, total in zip(
                *[rows[c].tolist() for c in cols]):
            if self.chunk is None or self.chunk[0] != cid:
                self._close_chunk()
                self.chunk = (cid, int(last_t), _opt(from_none), bool(cancels), _opt(after_cancel), [],
                              int(total))
            self.chunk[5].append((_opt(lo), int(hi), _opt(state)))
        return ()

    def finish(self, key):
        self.key = key
        self._close_chunk()
        out = list(self.entries)
        if self.pending is not None:
            out.append((*key, None, None, self.pending, self.total))
        return out


def _opt(v):
    return None if v is None or v != v else int(v)


class _ChunkReports(KeyedProcessor):
    """Second pass over one chunk: the chain from its true entering deadline."""

    def __init__(self, period_ms: int):
        self.period = period_ms

    def start(self, key):
        self.pending = None
        self.started = False

    def process(self, key, rows):
        out = []
        for t, idx, kind, d_in in zip(rows["_t"].tolist(), rows["_idx"].tolist(), rows["_kind"].tolist(),
                                      rows["_d_in"].tolist()):
            if not self.started:
                self.pending = _opt(d_in)
                self.started = True
            t, idx = int(t), int(idx)
            if self.pending is not None and t >= self.pending:
                out.append((*key[:-1], self.pending, idx))
                self.pending = None
            if kind == REARM or kind == ARM and self.pending is None:
                self.pending = t + self.period
            elif kind == CANCEL:
                self.pending = None
        return out


def _key_columns(keys: list[str]) -> list[str]:
    return [c for i in range(len(keys)) for c in (f"_pn{i}", f"_pv{i}")]


def _with_key_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key as an is-null flag and a value with a stand-in for null, so
    joins on them are plain equi-joins that keep the partitioning."""
    for i, k in enumerate(keys):
        df = (df.withColumn(f"_pn{i}", F.col(k).isNull())
              .withColumn(f"_pv{i}", F.coalesce(F.col(k), key_stand_in(df.schema[k].dataType))))
    return df


def one_row_per_millisecond(rows: DataFrame, keys: list[str]) -> DataFrame:
    """What the rows of each ``keys`` and ``_t`` do together: ``_kind``, the least ``_idx``, and their number ``_n``.

    No deadline fires between rows of one time, so after a cancelling row only the arming rows behind it matter."""
    armed, cancelled = (F.max(F.when(F.col("_kind") == kind, F.col("_tb"))) for kind in (ARM, CANCEL))
    kind = (F.when(cancelled.isNull(), F.when(armed.isNull(), NEUTRAL).otherwise(ARM))
            .when(armed > cancelled, REARM).otherwise(CANCEL))
    return rows.groupBy(*keys, "_t").agg(kind.alias("_kind"), F.min("_idx").alias("_idx"),
                                         F.count(F.lit(1)).alias("_n"))


def deadline_chain(rows: DataFrame, keys: list[str], schema_keys: str, period_ms: int,
                   splits: list | None, chunk_periods: int = 256, with_counts: bool = True,
                   distinct_rows: bool = False) -> DataFrame:
    """The self-re-arming deadline chain per key over ``rows`` with columns
    ``keys``, ``_t``, ``_tb`` and optionally ``_kind`` (``ARM`` when absent):
    an arming row sets ``_t + period`` when nothing is pending, a cancelling
    row drops the pending deadline, and a pending deadline fires before the
    first row at or after it. Returns ``keys, report_ms, count`` (rows before
    the deadline; 0 when ``with_counts`` is off) for every deadline that
    fires, including those pending at the end of input."""
    if "_kind" not in rows.columns:
        rows = rows.withColumn("_kind", F.lit(ARM))
    if with_counts:
        indexed = ordered_scan(rows, keys, ["_t", "_tb"], [Carry("_idx", "sum", F.lit(1))], splits=splits,
                               distinct_rows=distinct_rows)
    else:
        indexed = (rows.distinct() if distinct_rows else rows).withColumn("_idx", F.lit(0).cast("long"))
    chunk_ms = int(period_ms) * int(chunk_periods)
    chunked = _with_key_columns(indexed.withColumn("_chunk", window_start(F.col("_t"), chunk_ms)), keys)
    # One shuffle of the rows serves both passes: partition on non-null key
    # columns and chunk, and join the entering deadlines on the same columns.
    place = [*_key_columns(keys), "_chunk"]
    parts = one_row_per_millisecond(chunked.repartition(scan_tasks(rows, splits or []), *place), [*keys, *place])
    maps = keyed_process(parts, [*keys, "_chunk"], ["_t"],
                         lambda: _ChunkMap(period_ms, chunk_ms),
                         f"{schema_keys}, _chunk bigint, _last_t bigint, _from_none bigint, _cancels int, "
                         "_after_cancel bigint, _lower bigint, _upper bigint, _leave bigint, _total bigint, "
                         "_rows bigint", partitioned=True)
    entries = keyed_process(maps, keys, ["_chunk", "_upper"], _Stitch,
                            f"{schema_keys}, _chunk bigint, _d_in bigint, _end_ms bigint, _end_count bigint")
    starts = _with_key_columns(entries.where(F.col("_chunk").isNotNull()), keys).select(*place, "_d_in")
    replay = parts.join(starts, place, "inner").select(*keys, "_chunk", "_t", "_idx", "_kind", "_d_in")
    reports = keyed_process(replay, [*keys, "_chunk"], ["_t"], lambda: _ChunkReports(period_ms),
                            f"{schema_keys}, report_ms bigint, count bigint", partitioned=True)
    final = entries.where(F.col("_chunk").isNull()).select(
        *keys, F.col("_end_ms").alias("report_ms"), F.col("_end_count").alias("count"))
    return reports.unionByName(final)


def periodic_reports(df: DataFrame, key: str, ts: str, tiebreak: str, period_ms: int = 10_000,
                     sample: DataFrame | None = None, chunk_periods: int = 256,
                     distinct_rows: bool = False) -> DataFrame:
    """Reports ``(key, report_ms, count)`` of the self-re-arming timer: a row
    arms a deadline ``ts + period`` when none is pending, and each deadline
    reports the key's number of rows stamped before it.

    Exact and parallel: rows get their global index by the ordered scan and
    are cut into time chunks of ``chunk_periods`` periods. A first pass maps,
    per chunk, entering deadline to leaving deadline; a per-key walk over
    those small maps (about one row per chunk) fixes each chunk's entering
    deadline; a second pass replays each chunk from it and emits the reports.
    No task holds more than one chunk of one key, with a row per millisecond."""
    rows = df.where(F.col(ts).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_t"), F.col(tiebreak).alias("_tb"))
    splits = scan_splits(sample if sample is not None else df, ts)
    key_type = df.schema[key].dataType.simpleString()
    out = deadline_chain(rows, ["_key"], f"_key {key_type}", period_ms, splits, chunk_periods,
                         distinct_rows=distinct_rows)
    return out.select(F.col("_key").alias(key), "report_ms", "count")
