"""Search a query set against all vectors in pairs of bounded blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_VALUES = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def nearest_in_blocks(
    queries: DataFrame, rows: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], k: int, score: str
) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest scores of each query, ties to the smaller vec_id.

    queries and rows have vec_id and embedding. They are dealt into blocks of bounded size by a hash of their ids;
    each block of queries meets each block of rows once. search takes the two blocks and returns query_id, vec_id
    and score (of type `score`) of at least each query's k best rows there; these few meet again for the ranking.
    """
    shape = rows.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    size = max(1, min(BLOCK_ROWS, BLOCK_VALUES // max(1, shape["width"] or 1)))
    across, down = -(-shape["n"] // size) or 1, -(-queries.count() // size) or 1
    block = F.xxhash64("vec_id")
    dealt_rows = rows.withColumns(
        {"across": F.pmod(block, F.lit(across)), "down": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))}
    )
    dealt_queries = queries.withColumns(
        {"down": F.pmod(block, F.lit(down)).cast("int"), "across": F.explode(F.sequence(F.lit(0), F.lit(across - 1)))}
    ).withColumn("across", F.col("across").cast("long"))

    def meet(some_queries: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        parts = [x.drop_duplicates("vec_id").sort_values("vec_id") for x in (some_queries, some_rows)]
        if all(map(len, parts)):
            return search(*parts)
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["across", "down"]
    found = dealt_queries.groupBy(key).cogroup(dealt_rows.groupBy(key)).applyInPandas(
        meet, f"query_id long, vec_id long, score {score}"
    )
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
