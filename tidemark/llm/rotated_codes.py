"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector's code holds the signs of its rotated components, packed into bytes. The code's own inner product with the
vector it stands for corrects the estimate of any inner product, and bounds its error. Only vectors whose estimate
may reach the best k within that bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vector_blocks import matrix, nearest_in_blocks, usable

BITS_PER_DIMENSION = 4
ERROR_WIDTHS = 3.0
TOGETHER = 64


@lru_cache(maxsize=4)
def rotation(width: int, bits: int) -> np.ndarray:
    """Maps vectors of this width into a random subspace of `bits` dimensions and keeps their inner products."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(bits, width)))[0].T


def code_length(width: int) -> int:
    return max(64, -(-width * BITS_PER_DIMENSION // 8) * 8)


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """The index: vec_id and embedding of each usable vector with its code, length and correction.

    Null and zero vectors and those that hold nulls or non-finite numbers are left out.
    """
    kept = vectors.select("vec_id", "embedding").where(
        usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    )
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 1

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(width, code_length(width))
        for frame in frames:
            for at in range(0, len(frame), 4096):
                some = frame.iloc[at : at + 4096]
                rows = matrix(some["embedding"], width)
                lengths = np.linalg.norm(rows, axis=1)
                turned = rows / lengths[:, None] @ turn
                codes = np.packbits(turned > 0, axis=1)
                correction = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
                yield some.assign(code=[x.tobytes() for x in codes], length=lengths, correction=correction)

    kind = kept.schema["embedding"].dataType.simpleString()
    columns = f"vec_id long, embedding {kind}, code binary, length double, correction double"
    return kept.mapInPandas(encode, columns)


def search_codes(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest found of each query, by exact inner product.

    index comes from encode_vectors, and queries are some of its rows. A query's
    own vec_id is no result, and rows that repeat a vec_id count once. Empty tables give no rows.
    """

    def search(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        asked, vectors = (matrix(x["embedding"], index_width) for x in (some, rows))
        codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        bits = codes.shape[1] * 8
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        length, correction = rows["length"].to_numpy(), rows["correction"].to_numpy()
        scale = (length / correction / np.sqrt(bits)).astype(np.float32)
        spread = length * np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(bits - 1)
        turned = (asked @ rotation(index_width, bits)).astype(np.float32)
        query_ids, ids = some["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        error = ERROR_WIDTHS * np.linalg.norm(asked, axis=1)
        found = []
        for at in range(0, len(some), TOGETHER):
            for i, estimate in enumerate(turned[at : at + TOGETHER] @ signs.T * scale, at):
                others = ids != query_ids[i]
                estimate, slack = estimate[others], error[i] * spread[others]
                near = np.flatnonzero(others)
                if len(near) > k:
                    least = np.partition(estimate - slack, -k)[-k]
                    near = near[estimate + slack >= least]
                exact = vectors[near] @ asked[i]
                order = np.lexsort((ids[near], -exact))[:k]
                found.append((query_ids[i], ids[near[order]], exact[order]))
        return pd.DataFrame(
            {
                "query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]),
                "vec_id": np.concatenate([x[1] for x in found]),
                "score": np.concatenate([x[2] for x in found]),
            }
        )

    index_width = index.agg(F.max(F.size("embedding"))).first()[0] or 1
    return nearest_in_blocks(queries, index, search, k, "double")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    index = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search_codes(index, index.where("vec_id % 20 = 0"), 20)
