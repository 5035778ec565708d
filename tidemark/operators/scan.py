"""Ordered scans: running aggregates and look-backs in a fixed row order.

Per-key state in a stream (a running minimum, the previous value, the greatest
time seen so far) becomes an ordered scan on a table. A plain
``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task,
and a key-less order puts the whole table there. :func:`ordered_scan` instead
cuts the order into buckets of about equal row count and runs in three steps:

1. aggregate each (key, bucket) to one summary row (partial aggregation, a
   small shuffle);
2. scan the summaries of each key in bucket order (at most ``buckets`` rows per
   key) to get what every bucket carries in from the buckets before it;
3. join the carry back on (key, bucket) and finish inside each bucket with an
   ordinary window function.

A hot key is therefore spread over all buckets, and no task holds more than
about one bucket of one key. The bucket bounds are approximate quantiles of
the leading order column, so skew in that column cannot make one bucket large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


BUCKET = "_scan_bucket"
KINDS = {"max", "min", "sum", "prev", "last_nonnull", "first"}


@dataclass(frozen=True)
class Carry:
    """One running value to compute.

    kind:
      ``max``/``min``/``sum``  aggregate of ``expr`` over the key's rows before
                               this one (``inclusive`` adds this row); ``sum``
                               of no rows is 0, ``max``/``min`` of none is null
      ``prev``                 ``expr`` at the key's previous row (null at the
                               first row)
      ``last_nonnull``         the latest non-null ``expr`` before this row
                               (``inclusive`` lets this row count)
      ``first``                ``expr`` at the key's first row
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = False

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown carry kind {self.kind!r}")


ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 1 << 17
TREE_LIMIT = 255


def bucket_count(df: DataFrame, buckets: int | None) -> int:
    """Buckets for a scan over ``df``: about ``ROWS_PER_BUCKET`` rows each.

    The row count of a raw Parquet table comes from file footers; at least 8
    buckets, so small inputs still exercise the carry, and at most
    ``MAX_BUCKETS``."""
    if buckets:
        return max(1, int(buckets))
    key = ("rows", df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _SPLITS_CACHE:
        _remember(key, df.count())
    rows = _SPLITS_CACHE[key]
    return int(min(MAX_BUCKETS, max(8, -(-rows // ROWS_PER_BUCKET))))


_SPLITS_CACHE: dict = {}
_SPLITS_CACHE_SIZE = 128


def _remember(key, value) -> None:
    if len(_SPLITS_CACHE) >= _SPLITS_CACHE_SIZE:
        _SPLITS_CACHE.pop(next(iter(_SPLITS_CACHE)))
    _SPLITS_CACHE[key] = value


def quantile_splits(df: DataFrame, col: str, buckets: int) -> list:
    """Approximate quantile bounds that cut ``col`` into ``buckets`` parts.

    One distributed pass over a single column; only ``buckets - 1`` numbers
    come back to the driver. Bounds (and row counts) are remembered per input
    plan for the session: they only balance the buckets, so a stale value can
    never change a result.
    """
    if buckets <= 1:
        return []
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), col, buckets)
    if key in _SPLITS_CACHE:
        return _SPLITS_CACHE[key]
    splits = _compute_splits(df, col, buckets)
    _remember(key, splits)
    return splits


def _compute_splits(df: DataFrame, col: str, buckets: int) -> list:
    probs = [i / buckets for i in range(1, buckets)]
    values = (df.select(F.col(col).cast("double").alias("_q"))
              .where(F.col("_q").isNotNull())
              .approxQuantile("_q", probs, 1.0 / (4 * buckets)))
    integral = isinstance(df.schema[col].dataType, (T.LongType, T.IntegerType, T.ShortType))
    cleaned = sorted({int(v) if integral else v for v in values})
    return cleaned


def bucket_of(col: Column, splits: list) -> Column:
    """Index of the bucket holding ``col``: a balanced tree of comparisons,
    so each row pays ``log2(len(splits))`` comparisons inside generated code.
    Meant for up to ``TREE_LIMIT`` splits; :func:`with_buckets` switches to a
    binary search for more."""

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(splits[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(splits)).cast("int")


def scan_splits(sample: DataFrame, on: str, buckets: int | None = None) -> list:
    """Bucket bounds for scans ordered by ``on``, from ``sample`` (any frame
    with the column whose value distribution is representative, typically
    the raw table before de-duplication, which is cheap to read)."""
    return quantile_splits(sample, on, bucket_count(sample, buckets))


def scan_tasks(df: DataFrame, splits: list) -> int:
    """Partitions for an exchange of the rows that ``splits`` cut: one for each bucket, so that more rows make more
    tasks and not larger ones."""
    return max(df.sparkSession.sparkContext.defaultParallelism, len(splits) + 1)


def with_buckets(df: DataFrame, on, buckets: int | None = None,
                 sample: DataFrame | None = None, name: str = BUCKET,
                 splits: list | None = None) -> DataFrame:
    """Add a bucket index that is non-decreasing in ``on`` (a column name, or
    an expression when ``splits`` are given)."""
    if splits is None:
        splits = scan_splits(sample if sample is not None else df, on, buckets)
    value = F.col(on) if isinstance(on, str) else on
    if len(splits) <= TREE_LIMIT:
        return df.withColumn(name, bucket_of(value, splits))
    # Many buckets: Spark's Bucketizer does a binary search in the JVM. The
    # values go through double, which keeps their order (equal doubles only
    # merge neighbouring bounds), so buckets stay monotone.
    from pyspark.ml.feature import Bucketizer
    bounds = sorted({float(x) for x in splits})
    edges = [float("-inf"), *bounds, float("inf")]
    src = f"{name}_value"
    staged = df.withColumn(src, value.cast("double"))
    out = Bucketizer(splits=edges, inputCol=src, outputCol=name, handleInvalid="keep").transform(staged)
    return out.withColumn(name, F.col(name).cast("int")).drop(src)


def _summary_agg(c: Carry, order: list[str]) -> Column:
    # A single order column is used as is: a primitive ordering keeps the
    # summary a hash aggregate, where a struct ordering needs a sort.
    key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    if c.kind == "max":
        return F.max(c.expr)
    if c.kind == "min":
        return F.min(c.expr)
    if c.kind == "sum":
        return F.sum(c.expr)
    if c.kind == "prev":
        return F.max_by(c.expr, key)
    if c.kind == "last_nonnull":
        return F.max_by(c.expr, F.when(c.expr.isNotNull(), key))
    return F.min_by(c.expr, key)  # first


def _carry_over(c: Carry, s: str, wk) -> Column:
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    if c.kind == "max":
        return F.max(s).over(before)
    if c.kind == "min":
        return F.min(s).over(before)
    if c.kind == "sum":
        return F.sum(s).over(before)
    if c.kind == "prev":
        return F.last(s).over(before)
    if c.kind == "last_nonnull":
        return F.last(s, ignorenulls=True).over(before)
    return F.first(s).over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _finish(c: Carry, carried: Column, wb, rank: Column) -> Column:
    frame = wb.rowsBetween(Window.unboundedPreceding, 0 if c.inclusive else -1)
    if c.kind == "max":
        return F.greatest(carried, F.max(c.expr).over(frame))
    if c.kind == "min":
        return F.least(carried, F.min(c.expr).over(frame))
    if c.kind == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(F.sum(c.expr).over(frame), F.lit(0))
    if c.kind == "prev":
        return F.when(rank == 1, carried).otherwise(F.lag(c.expr, 1).over(wb))
    if c.kind == "last_nonnull":
        return F.coalesce(F.last(c.expr, ignorenulls=True).over(frame), carried)
    return carried  # first


def key_stand_in(dtype: T.DataType) -> Column:
    """A non-null stand-in value of ``dtype`` for a null key."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    raise TypeError(f"unsupported key type {dtype.simpleString()}")


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], carries: list[Carry],
                 buckets: int | None = None, bucket_on: str | None = None,
                 sample: DataFrame | None = None, splits: list | None = None,
                 distinct_rows: bool = False) -> DataFrame:
    """Add one column per :class:`Carry`, computed along ``order`` within ``keys``.

    ``order`` must be unique within a key (add an id as the last column).
    Rows with null keys form their own group. ``bucket_on`` (default the
    first order column) must be numeric and non-decreasing along ``order``.
    Bucket bounds come from ``splits`` when given, else from quantiles of
    ``sample`` (default ``df``); pass a cheap sample when ``df`` is the
    output of shuffles.

    Keys are carried as two non-null columns each (is-null flag and value
    with a stand-in for null), so the carry join is a plain equi-join whose
    hash partitioning the per-bucket window reuses: the rows are shuffled
    once. With ``distinct_rows`` identical rows (re-delivered copies) are
    dropped inside that same partitioning, since copies share key and
    bucket, instead of in a shuffle of their own.
    """
    keys = list(keys)
    order = list(order)
    bucket_on = bucket_on or order[0]
    if splits is None:
        splits = scan_splits(sample if sample is not None else df, bucket_on, buckets)
    data = with_buckets(df, bucket_on, splits=splits)
    group = []
    for i, k in enumerate(keys):
        data = (data.withColumn(f"_kn{i}", F.col(k).isNull())
                .withColumn(f"_kv{i}", F.coalesce(F.col(k), key_stand_in(df.schema[k].dataType))))
        group += [f"_kn{i}", f"_kv{i}"]
    if distinct_rows:
        data = data.repartition(scan_tasks(df, splits), *group, BUCKET).distinct()

    summary_cols = [f"_s{i}" for i in range(len(carries))]
    summary = data.groupBy(*group, BUCKET).agg(
        *[_summary_agg(c, order).alias(s) for c, s in zip(carries, summary_cols)])
    wk = (Window.partitionBy(*group) if group else Window).orderBy(BUCKET)
    carry_cols = [f"_c{i}" for i in range(len(carries))]
    carry = summary.select(
        *group, BUCKET,
        *[_carry_over(c, s, wk).alias(cc) for c, s, cc in zip(carries, summary_cols, carry_cols)])
    if not keys:
        # One row per bucket: the bucket count bounds its size.
        carry = F.broadcast(carry)
    joined = data.join(carry, [*group, BUCKET], "inner")

    wb = Window.partitionBy(*group, BUCKET).orderBy(*order)
    rank = F.row_number().over(wb)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_finish(c, F.col(cc), wb, rank).alias(c.name) for c, cc in zip(carries, carry_cols)])
    return out
