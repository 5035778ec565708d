"""Event-sequence detection: n adjacent events of one key matching named
steps within a time span.

Adjacency means "next event of the same key", so any other event in between
breaks a run, and matches may overlap. On a table this is ``lead`` over the
key's events in time order. To keep an active key from landing in one task,
events are cut into time buckets of about equal row count. A match can reach
beyond its bucket by ``n - 1`` events, so each bucket is given that many first
events of the buckets after it, from a table with one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import bucket_count, quantile_splits, with_buckets


def sequence_match(df: DataFrame, key: str, ts: str, tiebreak: str, step_col: str,
                   steps: list, within_ms: int, carry: list[str],
                   buckets: int | None = None, sample: DataFrame | None = None,
                   distinct_rows: bool = False) -> DataFrame:
    """One row per match: ``key``, then for each step ``i`` (1-based) the
    columns ``step{i}_<c>`` for ``c`` in ``carry`` plus ``step{i}_ts``.

    A match is ``len(steps)`` adjacent events of a key (ordered by ``ts`` then
    ``tiebreak``) whose ``step_col`` equals the step values in order, with
    ``last ts - first ts < within_ms``. With ``distinct_rows``, identical
    input rows (re-delivered copies) count once; they are dropped inside the
    (key, bucket) partitioning the pattern search needs anyway."""
    n = len(steps)
    source = sample if sample is not None else df
    splits = quantile_splits(source.where(F.col(ts).isNotNull()), ts, bucket_count(source, buckets))
    event = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"), F.col(step_col).alias("step"),
                     *[F.col(c).alias(c) for c in carry])
    rows = with_buckets(df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()), ts, name="_bucket", splits=splits)
    place = ["_key", "_bucket"]
    placed = rows.select(F.col(key).alias("_key"), "_bucket", event.alias("_e")).repartition(*place)
    in_order = Window.partitionBy(*place).orderBy("_e.ts", "_e.tb")
    numbered = (placed.distinct() if distinct_rows else placed).select(
        *place, F.row_number().over(in_order).alias("_at"),
        *[(F.lead("_e", i).over(in_order) if i else F.col("_e")).alias(f"_s{i}") for i in range(n)])

    first = F.sort_array(F.collect_list(F.when(F.col("_at") < n, F.col("_s0"))))
    summary = numbered.groupBy(*place).agg(F.count(F.lit(1)).alias("_size"), first.alias("_first"))
    later = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(1, max(1, n - 1))
    ahead = summary.select(*place, "_size", F.flatten(F.collect_list("_first").over(later)).alias("_ahead"))

    joined = numbered.join(ahead, place)
    found = [F.col("_s0")]
    for i in range(1, n):
        beyond = F.col("_at") + i - F.col("_size")
        found.append(F.when(beyond > 0, F.get("_ahead", beyond.cast("int") - 1)).otherwise(F.col(f"_s{i}")))
    framed = joined.select("_key", *[x.alias(f"_s{i}") for i, x in enumerate(found)])
    matches = framed.where(F.col(f"_s{n - 1}.ts") - F.col("_s0.ts") < F.lit(int(within_ms)))
    for i, value in enumerate(steps):
        matches = matches.where(F.col(f"_s{i}.step") == F.lit(value))
    out = [F.col("_key").alias(key)]
    for i in range(n):
        out += [F.col(f"_s{i}.{c}").alias(f"step{i + 1}_{c}") for c in carry]
        out.append(F.col(f"_s{i}.ts").alias(f"step{i + 1}_ts"))
    return matches.select(*out)
