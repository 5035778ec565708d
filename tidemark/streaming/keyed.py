"""Caller logic per key, with typed state and timers that outlive the query.

A :class:`KeyedLogic` sees the rows of one key in time order and may set timers.
:func:`process_stream` runs it over a stream: rows wait in the state store until
the watermark has passed them, so neither the cut into micro-batches nor a stop
changes what the logic sees. Many rows of a key travel and wait as one value. Two inputs that share their state are joined by
:func:`both` first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.functions.time import to_timestamp_ms
from tidemark.streaming.runner import is_directory, run_available

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLOSING_MS = 253_370_764_800_000
TIME = "_time_ms"
PACK = "_rows"
PACK_ROWS, PACK_BYTES = 500_000, 32_000_000
BLOCK_MS = 600_000


class Timers(set):
    """The pending timers of one key: add a time in epoch ms to set one, discard it to cancel."""


class KeyedLogic:
    """What to do with the rows and timers of a key; each method yields output tuples.

    ``state`` declares the fields that are kept per key, all null at first. A timer fires before rows of its own
    millisecond, and once. Keep nothing on the object itself: it serves many keys.
    """

    state = "value bigint"

    def on_row(self, key: tuple, state: dict, row: Row, timers: Timers) -> Iterable[tuple]:
        return ()

    def on_timer(self, key: tuple, state: dict, at_ms: int, timers: Timers) -> Iterable[tuple]:
        return ()


def _fire(logic: KeyedLogic, key: tuple, state: dict, timers: Timers, until_ms: int | None) -> Iterator[tuple]:
    """Fire timers up to and including ``until_ms``, all if it is None, and those that they set in turn."""
    while timers and (until_ms is None or min(timers) <= until_ms):
        at = min(timers)
        timers.discard(at)
        yield from logic.on_timer(key, state, at, timers)


def _to_pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _from_packs(packs: Iterable[bytes]) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(pack).read_all() for pack in packs])


def _packed_by_key(keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the rows of a key that a task meets among ``PACK_ROWS`` rows into one binary value, in order of time."""

    def pack(rows: pa.Table) -> pa.RecordBatch:
        code = np.zeros(len(rows), dtype=np.int64)
        for name in keys:
            values = rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
            code = np.unique(code * len(values.dictionary) + values.indices.to_numpy(), return_inverse=True)[1]
        order = np.lexsort((rows[TIME].to_numpy(), code))
        rows, code = rows.take(order), code[order]
        starts = np.flatnonzero(np.diff(code, prepend=-1))
        packs = [_to_pack(rows.slice(lo, hi - lo)) for lo, hi in zip(starts, [*starts[1:], len(rows)])]
        firsts = rows.select(keys).take(starts).combine_chunks()
        return pa.RecordBatch.from_arrays([*(x.combine_chunks() for x in firsts.columns), pa.array(packs, pa.binary())],
                                          names=[*keys, PACK])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= PACK_ROWS:
                yield pack(pa.Table.from_batches(held))
                held, count = [], 0
        if count:
            yield pack(pa.Table.from_batches(held))

    return run


def _row_type(names: list[str]) -> type[Row]:
    """Rows of these columns that find a value by its name without a search, as logic asks for several of every row."""
    named = {x: property(itemgetter(i)) for i, x in enumerate(names) if not hasattr(Row, x)}
    return type("Row", (Row,), {"__fields__": names, **named})


def _values(column: pa.ChunkedArray) -> list:
    """Python values as Spark's rows have them: instants in local time, without a zone."""
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        numbers = column.fill_null(0).to_numpy().astype(object)
        numbers[column.is_null().to_numpy()] = None
        return numbers.tolist()
    if pa.types.is_string(column.type):
        return column.to_numpy().tolist()
    values = column.to_pylist()
    if pa.types.is_timestamp(column.type) and column.type.tz:
        return [x and x.astimezone().replace(tzinfo=None) for x in values]
    return values


def _columns_type(schema: T.StructType) -> T.StructType:
    """Many rows of ``schema`` as one, with an array for each column."""
    return T.StructType([T.StructField(x.name, T.ArrayType(x.dataType)) for x in schema])


def _as_columns(found: Iterable[tuple], schema: T.StructType) -> Iterator[Row]:
    """Rows of ``schema`` in rows of :func:`_columns_type`. Spark holds all that a key puts out in a micro-batch, and
    numbers take a tenth of the memory this way."""
    make, found = Row(*schema.fieldNames()), iter(found)
    kinds = [{T.LongType(): np.int64, T.DoubleType(): np.float64}.get(x.dataType) for x in schema]
    while rows := list(islice(found, PACK_ROWS // 10)):
        yield make(*(list(x) if kind is None or None in x else np.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)))


class _StreamProcessor(StatefulProcessor):
    """Keeps waiting rows by blocks of time and hands over those that the watermark has passed.

    Rows come and wait in packs. One block of a key is in memory at a time, and of that ``PACK_ROWS`` rows as Python
    objects at most."""

    def __init__(self, logic: KeyedLogic, schema: T.StructType, order: list[str], unique: list[str], slice_ms: int):
        self.logic, self.order, self.unique, self.slice = logic, order, unique, slice_ms
        self.block = slice_ms * -(-BLOCK_MS // slice_ms)
        self.schema = schema
        self.fields = T.StructType.fromDDL(logic.state).fieldNames()
        self.kept_schema = T.StructType.fromDDL(
            f"{logic.state}, _timers array<bigint>, _blocks array<struct<at: bigint, packs: bigint, first_ms: bigint>>")
        self.place_schema, self.pack_schema = T.StructType.fromDDL("at bigint, pack bigint"), T.StructType.fromDDL("rows binary")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", self.kept_schema)
        self.waiting = handle.getMapState("waiting", self.place_schema, self.pack_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return _as_columns(self._advance(key, (row[PACK] for row in rows), timerValues.getCurrentWatermarkInMs()), self.schema)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return _as_columns(self._advance(key, (), timerValues.getCurrentWatermarkInMs()), self.schema)

    def _advance(self, key, arrived: Iterable[bytes], watermark: int) -> Iterator[tuple]:
        *values, timers, blocks = self.kept.get() if self.kept.exists() else [None] * (len(self.fields) + 2)
        state, timers = dict(zip(self.fields, values)), Timers(timers or ())
        blocks = {at: (packs, first) for at, packs, first in blocks or ()}
        self._keep(arrived, blocks)
        until = watermark // self.slice * self.slice
        for at in sorted(at for at, (_, first) in blocks.items() if first < until):
            for time, row in self._due(at, blocks, until):
                if timers and min(timers) <= time:
                    yield from _fire(self.logic, key, state, timers, time)
                yield from self.logic.on_row(key, state, row, timers)
        yield from _fire(self.logic, key, state, timers, until)
        self.kept.update((*(state[x] for x in self.fields), sorted(timers), [(at, *x) for at, x in sorted(blocks.items())]))
        self._wake(timers, [first for _, first in blocks.values()], watermark)

    def _keep(self, arrived: Iterable[bytes], blocks: dict[int, tuple[int, int]]) -> None:
        """Let the rows that arrived wait, each in the block of its time."""
        held, count = [], 0
        for pack in arrived:
            held.append(pack)
            count += len(pack)
            if count >= PACK_BYTES:
                self._add(_from_packs(held), blocks)
                held, count = [], 0
        if held:
            self._add(_from_packs(held), blocks)

    def _add(self, rows: pa.Table, blocks: dict[int, tuple[int, int]]) -> None:
        rows = rows.sort_by(TIME)
        times = rows[TIME].to_numpy()
        starts = np.flatnonzero(np.diff(times // self.block, prepend=times[0] // self.block - 1)).tolist()
        for lo, hi in zip(starts, [*starts[1:], len(rows)]):
            at, first = int(times[lo]) // self.block, int(times[lo])
            packs, earliest = blocks.get(at, (0, first))
            self.waiting.updateValue((at, packs), (_to_pack(rows.slice(lo, hi - lo)),))
            blocks[at] = packs + 1, min(first, earliest)

    def _due(self, at: int, blocks: dict[int, tuple[int, int]], until: int) -> Iterator[tuple[int, Row]]:
        """The rows of a block before ``until``, in order and with their times; the others go on waiting."""
        packs, _ = blocks.pop(at)
        rows = _from_packs([self.waiting.getValue((at, i))[0] for i in range(packs)])
        for i in range(packs):
            self.waiting.removeKey((at, i))
        if (at + 1) * self.block > until:
            due = pc.less(rows[TIME], until)
            later, rows = rows.filter(pc.invert(due)), rows.filter(due)
            if len(later):
                self._add(self._once(later), blocks)
        rows = self._once(rows).sort_by([(x, "ascending") for x in self.order])
        make, place = partial(tuple.__new__, _row_type(rows.column_names)), rows.column_names.index(TIME)
        for lo in range(0, len(rows), PACK_ROWS // 10):
            columns = [_values(x) for x in rows.slice(lo, PACK_ROWS // 10).columns]
            yield from zip(columns[place], map(make, zip(*columns)))

    def _once(self, rows: pa.Table) -> pa.Table:
        if not self.unique or len(rows) < 2:
            return rows
        numbered = rows.select(self.unique).append_column("_row", pa.array(np.arange(len(rows))))
        return rows.take(numbered.group_by(self.unique).aggregate([("_row", "max")])["_row_max"])

    def _wake(self, timers: Timers, firsts: list[int], watermark: int) -> None:
        """Be called again when the first waiting row or timer is due, even if the key gets no more rows."""
        due = [(at // self.slice + 1) * self.slice for at in firsts] + [-(-at // self.slice) * self.slice for at in timers]
        for old in list(self.handle.listTimers()):
            self.handle.deleteTimer(old)
        if due:
            self.handle.registerTimer(max(min(due), watermark + 1))


def process_stream(df: DataFrame, keys: list[str], time_ms: str, logic: KeyedLogic, schema: str, lateness_ms: int,
                   order: list[str] | None = None, unique: list[str] | None = None, slice_ms: int = 60_000) -> DataFrame:
    """Run ``logic`` over a stream, in the order of ``time_ms`` and then ``order``.

    Rows wait until the greatest time seen is ``lateness_ms`` ahead of them. A row that comes later still is handled when
    it comes. Rows with a null time are skipped; rows that agree in ``unique`` count once while they wait. State and
    waiting rows need the RocksDB state store (:func:`keyed_state_store`)."""
    timed = df.where(F.col(time_ms).isNotNull()).withColumn(TIME, F.col(time_ms))
    # Spark drops rows behind the watermark where it sees the watermark's column; here they are handled instead.
    marked = timed.withColumn("_event_ts", to_timestamp_ms(F.col(TIME))).withWatermark(
        "_event_ts", f"{int(lateness_ms)} milliseconds")
    rows = marked.where(F.col("_event_ts") < to_timestamp_ms(F.lit(CLOSING_MS))).drop("_event_ts")
    output = T.StructType.fromDDL(schema)
    processor = _StreamProcessor(logic, output, [TIME, *(order or [])], unique or [], slice_ms)
    packs = rows.mapInArrow(_packed_by_key(keys), T.StructType([*(rows.schema[x] for x in keys), T.StructField(PACK, T.BinaryType())]))
    found = packs.groupBy(*keys).transformWithState(processor, _columns_type(output), "Append", "EventTime")
    return found.select(F.inline(F.arrays_zip(*output.fieldNames())))


def both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two inputs whose keys share state and timers: ``_input`` is 0 for rows of ``left`` and 1 for those of ``right``."""
    return left.withColumn("_input", F.lit(0)).unionByName(right.withColumn("_input", F.lit(1)), allowMissingColumns=True)


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB, which :func:`process_stream` needs.

    They get a state partition for each core and not for each shuffle partition: every one of them has a store and a
    Python worker to open in each micro-batch. The number stays with the query's checkpoint."""
    settings = {PROVIDER: ROCKSDB, "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_keyed(rows: DataFrame, location: str, process: Callable[[DataFrame], DataFrame], time_ms: str,
              closing: bool = True) -> DataFrame:
    """Process what a stream has to offer now and return all rows put out so far.

    ``process`` applies :func:`process_stream`. State lives below ``location``: the next run there goes on from it. With
    ``closing`` the input counts as ended afterwards, so that waiting rows are handled and all timers fire; leave it out
    if more is to come."""
    spark, marks = rows.sparkSession, f"{location}/closing"
    mark = spark.range(1).select(F.lit(CLOSING_MS).alias(time_ms))
    if not is_directory(spark, marks):
        mark.limit(0).write.parquet(marks)
    ending = spark.readStream.schema(mark.schema).parquet(marks)
    found = process(rows.unionByName(ending, allowMissingColumns=True))
    with keyed_state_store(spark):
        run_available(found, f"{location}/checkpoint", sink=f"{location}/output")
        if closing:
            mark.write.mode("append").parquet(marks)
            run_available(found, f"{location}/checkpoint", sink=f"{location}/output")
    return spark.read.schema(found.schema).parquet(f"{location}/output")
