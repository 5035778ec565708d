"""Hooks for caller-supplied Python logic.

Built-in column expressions come first everywhere in this package; these
hooks are for logic that genuinely needs Python. All of them move data in
Arrow batches (pandas), never one row per call.

* :func:`map_rows`            a vectorised per-row mapping or predicate
* :func:`flat_map`            zero to n output rows per input row
* :func:`map_with_lifecycle`  per-task setup and teardown around a mapping
* :func:`aggregate_mergeable` a caller's accumulator (create, add, merge,
                              finish) with map-side partial aggregation
* :func:`apply_per_window`    a caller's function over all rows of a window
* :func:`keyed_process`       per-key state and timers, rows in time order
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import window_start


def map_rows(fn: Callable[[pd.Series], pd.Series], return_type) -> Callable[..., Column]:
    """Wrap ``fn`` (Series in, Series out) as a vectorised column function
    usable in ``select`` and ``where``."""
    return F.pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may return any number of rows per
    input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def map_with_lifecycle(df: DataFrame, setup: Callable[[], object],
                       fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                       teardown: Callable[[object], None], schema) -> DataFrame:
    """Run ``setup`` once per task before its first batch, ``fn(resource,
    batch)`` for every batch, and ``teardown(resource)`` once after the last
    batch, also when the task fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def task_label() -> str:
    """A label of the running task: stage, partition and attempt."""
    from pyspark import TaskContext
    ctx = TaskContext.get()
    if ctx is None:
        return "driver"
    return f"stage-{ctx.stageId()}-partition-{ctx.partitionId()}-attempt-{ctx.attemptNumber()}"


class Accumulator:
    """A mergeable aggregate: subclasses define the four steps."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, rows: dict):
        """Fold some of the group's rows (column name to numpy array) into
        ``acc`` and return it."""
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def finish(self, acc) -> dict:
        """The output columns of the group."""
        raise NotImplementedError


KEYS_HELD = 20_000


def aggregate_mergeable(df: DataFrame, keys: list[str], acc: Accumulator, schema: str,
                        value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Aggregate per key with a caller's accumulator.

    Each task folds its own rows into one partial accumulator per key (the
    map-side combine), only the pickled partials are shuffled, and the final
    step merges a key's partials and finishes, in ``partitions`` tasks. A hot
    key costs few partials per input partition, never all of its rows in one
    task; a task passes its partials on whenever it holds ``KEYS_HELD`` keys."""
    key_schema = T.StructType([df.schema[k] for k in keys])
    partial_schema = T.StructType(list(key_schema.fields) + [T.StructField("_acc", T.BinaryType())])

    def packed(state: dict) -> pd.DataFrame:
        return pd.DataFrame([[*k, pickle.dumps(v)] for k, v in state.items()], columns=[*keys, "_acc"])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for pdf in batches:
            pdf = pdf.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True)
            arrays = {c: pdf[c].to_numpy() for c in value_cols}
            key_arrays = [pdf[k].to_numpy() for k in keys]
            for lo, hi in _key_runs(pdf, keys):
                key = tuple(_norm(a[lo]) for a in key_arrays)
                got = state.get(key)
                state[key] = acc.add(acc.create() if got is None else got,
                                     {c: a[lo:hi] for c, a in arrays.items()})
            if len(state) >= KEYS_HELD:
                yield packed(state)
                state = {}
        if state:
            yield packed(state)

    partial = df.select(*keys, *value_cols).mapInPandas(partials, partial_schema)
    return keyed_process(partial, keys, [], lambda: _MergePartials(acc), schema, partitions)


class _MergePartials:
    """Merges a key's pickled partial accumulators and finishes them."""

    def __init__(self, acc: Accumulator):
        self.acc = acc

    def start(self, key):
        self.total = self.acc.create()

    def process(self, key, rows):
        for blob in rows["_acc"]:
            self.total = self.acc.merge(self.total, pickle.loads(blob))
        return ()

    def finish(self, key):
        return [tuple(key) + tuple(self.acc.finish(self.total).values())]


def apply_per_window(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int,
                     fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame], schema,
                     distinct_rows: bool = False, partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and
    tumbling window with all of the window's rows (a pandas DataFrame); it
    returns output rows as a DataFrame or an iterable of tuples. The window bounds the
    group, so a hot key is split by time; only one window's rows are held in
    memory at a time. With ``distinct_rows``, identical rows (re-delivered
    copies) count once; they are dropped where the window's rows meet."""
    start = window_start(F.col(ts_ms), size_ms)
    framed = df.where(F.col(ts_ms).isNotNull()).withColumn("_window_start", start)
    columns = list(df.columns)
    places = [*keys, "_window_start"]
    placed = framed.repartition(partitions, *places) if partitions else framed.repartition(*places)
    return keyed_process(placed.distinct() if distinct_rows else placed, places, [ts_ms],
                         lambda: _WholeWindow(fn, size_ms, columns), schema, partitioned=True)


class _WholeWindow:
    """Buffers one window's rows and hands them to the caller's function."""

    def __init__(self, fn, size_ms: int, columns: list[str]):
        self.fn, self.size, self.columns = fn, size_ms, columns

    def start(self, key):
        self.parts = []

    def process(self, key, rows):
        self.parts.append({c: rows[c] for c in self.columns})
        return ()

    def finish(self, key):
        *k, ws = key
        if len(self.parts) == 1:
            cols = self.parts[0]
        else:
            cols = {c: np.concatenate([p[c] for p in self.parts]) for c in self.columns}
        out = self.fn(tuple(k), int(ws), int(ws) + self.size, pd.DataFrame(cols, copy=False))
        if isinstance(out, pd.DataFrame):
            return list(out.itertuples(index=False, name=None))
        return list(out)


class KeyedProcessor:
    """Caller logic for :func:`keyed_process`.

    ``start(key)`` begins a key, ``process(key, rows)`` receives the key's
    next rows in order (possibly in several calls) as a mapping from column
    name to a numpy array, and ``finish(key)`` ends the key: end of input,
    where pending timers fire. Each returns an iterable of output tuples in
    the order of the output schema."""

    def start(self, key: tuple) -> None:
        pass

    def process(self, key: tuple, rows: dict) -> Iterable[tuple]:
        return ()

    def finish(self, key: tuple) -> Iterable[tuple]:
        return ()


def _key_runs(pdf: pd.DataFrame, keys: list[str]) -> list[tuple[int, int]]:
    """Boundaries of runs of equal keys (nulls equal) in a sorted batch."""
    n = len(pdf)
    if n == 0:
        return []
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        col = pdf[k]
        prev = col.shift()
        differs = (col != prev) & ~(col.isna() & prev.isna())
        change |= differs.to_numpy()
    starts = np.flatnonzero(change).tolist()
    return list(zip(starts, starts[1:] + [n]))


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    return v.item() if hasattr(v, "item") else v


def keyed_process(df: DataFrame, keys: list[str], order: list[str],
                  make_processor: Callable[[], KeyedProcessor], schema,
                  partitions: int | None = None, partitioned: bool = False) -> DataFrame:
    """Run caller logic per key over the key's rows in ``order``.

    Rows are hash-partitioned by key and sorted within each partition, then
    streamed through the processor batch by batch: a key's rows are never
    collected into memory at once, and state carries across batch
    boundaries. Logic that is truly sequential per key runs in one task per
    key; callers should make ``keys`` as fine as their semantics allow.
    ``partitioned`` says rows with equal keys already share a partition, so
    only the sort is needed."""
    if partitioned:
        parts = df
    else:
        parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)
    names = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = make_processor()
        current = None
        for pdf in batches:
            out: list = []
            arrays = {c: pdf[c].to_numpy() for c in pdf.columns}
            key_arrays = [arrays[k] for k in keys]
            for lo, hi in _key_runs(pdf, keys):
                key = tuple(_norm(a[lo]) for a in key_arrays)
                if current is None or key != current:
                    if current is not None:
                        out.extend(proc.finish(current))
                    proc.start(key)
                    current = key
                out.extend(proc.process(key, {c: a[lo:hi] for c, a in arrays.items()}))
            if out:
                yield pd.DataFrame(out, columns=names)
        if current is not None:
            tail = list(proc.finish(current))
            if tail:
                yield pd.DataFrame(tail, columns=names)

    return ordered.mapInPandas(run, schema)
