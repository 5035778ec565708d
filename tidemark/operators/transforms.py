"""Row-wise operators: projections, filters, fan-out, routing and unions.

They are narrow transformations (no shuffle) except the explicit
repartitioning operators, and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import nullable_text, number_text


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def replicate(df: DataFrame, column: str, copies: dict) -> DataFrame:
    """Emit ``copies[value]`` identical copies of each row by its ``column``
    value (compared exactly); values not in ``copies`` give no row."""
    if not copies:
        return df.limit(0)
    lookup = F.create_map(*[x for k, v in copies.items() for x in (F.lit(k), F.lit(int(v)))])
    n = lookup[F.col(column)]
    return (df.withColumn("_copies", n)
            .where(F.col("_copies") > 0)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .drop("_copies", "_copy"))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions; rows are unchanged."""
    return df.repartition(int(n))


def partition_by_key(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Hash-partition so that all rows with equal keys (null being one value)
    share a partition. A later aggregate, window or join on a superset of
    these keys reuses the partitioning instead of shuffling again."""
    return df.repartition(int(n), *keys) if n else df.repartition(*keys)


def union_all(*dfs: DataFrame) -> DataFrame:
    """N-ary union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def co_map(left: DataFrame, right: DataFrame, left_cols: list[Column],
           right_cols: list[Column], left_copies: int = 1, right_copies: int = 1) -> DataFrame:
    """Map two differently shaped inputs into one output, each with its own
    expressions, without matching rows; each side may fan out to a fixed
    number of identical copies."""

    def fan(df: DataFrame, cols: list[Column], k: int) -> DataFrame:
        out = df.select(*cols)
        if k == 1:
            return out
        return (out.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), k))).drop("_copy"))

    return fan(left, left_cols, left_copies).unionByName(fan(right, right_cols, right_copies))


def reading_sentence() -> list[Column]:
    """``<sensor> temperature is <temp>`` for a reading."""
    return [F.lit("reading").alias("side"), F.col("sensor_id"),
            F.concat(nullable_text("sensor_id"), F.lit(" temperature is "),
                     number_text("temperature")).alias("message")]


def switch_sentence() -> list[Column]:
    """``<sensor> gate opens for <ms> ms`` for a switch."""
    return [F.lit("switch").alias("side"), F.col("sensor_id"),
            F.concat(nullable_text("sensor_id"), F.lit(" gate opens for "),
                     number_text("duration_ms"), F.lit(" ms")).alias("message")]


def below(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows with ``column`` strictly below ``threshold`` (null never)."""
    return df.where(F.col(column) < F.lit(float(threshold)))


def with_side_output(df: DataFrame, predicate: Column, main_tag: str = "main",
                     side_tag: str = "side") -> DataFrame:
    """Tag rows for two outputs from one pass: every row once under
    ``main_tag`` and, when ``predicate`` holds, once more under ``side_tag``.

    Writing the result partitioned by ``output`` delivers both outputs from a
    single scan of the input."""
    tags = (F.when(F.coalesce(predicate, F.lit(False)), F.array(F.lit(main_tag), F.lit(side_tag)))
            .otherwise(F.array(F.lit(main_tag))))
    return df.withColumn("output", F.explode(tags))


def write_outputs(tagged: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a frame tagged by :func:`with_side_output`, one folder per output."""
    tagged.write.mode("overwrite").partitionBy("output").format(fmt).save(path)
