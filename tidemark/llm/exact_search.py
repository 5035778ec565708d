"""Exact search for the largest inner products, a block of dimensions at a time.

Vectors lie in columns: one array per dimension. After each block of dimensions, the Cauchy-Schwarz inequality
bounds what the remaining ones can still add, and only rows that can reach the best k stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vector_blocks import matrix, nearest_in_blocks, usable

DIMENSIONS = 16
TOGETHER = 64


def remaining_lengths(rows: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the length of each row's part from there on, rounded up."""
    squares = np.cumsum((rows**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(squares[:, ::DIMENSIONS].T) * (1 + 1e-9)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """(query id, ids, products) of each query's k largest inner products, in rising order of ids on ties."""
    width = queries.shape[1]
    columns = np.ascontiguousarray(rows.T)
    query_left, row_left = remaining_lengths(queries), remaining_lengths(rows)
    for at in range(0, len(queries), TOGETHER):
        first = queries[at : at + TOGETHER, :DIMENSIONS] @ columns[:DIMENSIONS]
        for i, products in enumerate(first, at):
            alive = np.flatnonzero(ids != query_ids[i])
            products = products[alive]
            for block in range(1, -(-width // DIMENSIONS)):
                if len(alive) > k:
                    slack = query_left[block, i] * row_left[block, alive]
                    least = np.partition(products - slack, -k)[-k]
                    stays = products + slack >= least
                    alive, products = alive[stays], products[stays]
                some = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
                products = products + queries[i, some] @ columns[some, alive]
            order = np.lexsort((ids[alive], -products))[:k]
            yield query_ids[i], ids[alive[order]], products[order]


def search_whole_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k largest inner products with all other vectors.

    Both tables have vec_id and embedding, an array of whole numbers; other columns are ignored. Products must stay
    below 2**53. Null vectors and those that hold nulls or non-finite numbers take no part, shorter ones count as
    filled up with zeros, and rows that repeat a vec_id count once. Queries without any other vector, and empty
    tables, give no rows.
    """

    def search(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = max(some["embedding"].map(len).max(), rows["embedding"].map(len).max(), 1)
        parts = (some["vec_id"].to_numpy(), matrix(some["embedding"], width), rows["vec_id"].to_numpy())
        found = list(best_products(*parts, matrix(rows["embedding"], width), k))
        return pd.DataFrame(
            {
                "query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]),
                "vec_id": np.concatenate([x[1] for x in found]),
                "score": np.concatenate([x[2] for x in found]).astype(np.int64),
            }
        )

    whole, asked = (x.select("vec_id", "embedding").where(usable(F.col("embedding"))) for x in (vectors, queries))
    return nearest_in_blocks(asked, whole, search, k, "long")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding, over components in steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .where(usable(F.col("embedding")))
        .select("vec_id", steps.alias("embedding"))
    )
    return search_whole_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)
