"""Hard negatives for contrastive training, by a scan of one dimension after another.

Vectors lie in columns: one array per dimension. Each anchor reads the dimensions in which it is longest first. The least
and greatest values of the dimensions not yet read bound what they can still add to a score; rows that can no longer be
among the wanted ones leave the scan, until the scores of the others are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.llm.vector_blocks import BLOCK_ROWS, BLOCK_VALUES, matrix, nearest_in_blocks, usable

STEP = 8


def scanned(anchor: np.ndarray, columns: np.ndarray, ranges: np.ndarray, alive: np.ndarray, keep: Callable):
    """The rows that stay to the end, and their exact products with the anchor.

    columns has a row per dimension, ranges the least and greatest value of each, and alive marks the rows to start with.
    keep gets the least and the greatest score that each row left can have, and says which ones stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor[order] * ranges[:, order], axis=0)
    left = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
    rows = np.flatnonzero(alive)
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        some = order[at : at + STEP]
        read = columns[some] if len(rows) == columns.shape[1] else columns[np.ix_(some, rows)]
        scores = scores + anchor[some] @ read
        low, high = left[:, at + STEP] if at + STEP < len(order) else (0.0, 0.0)
        stays = keep(scores + low, scores + high)
        if not stays.all():
            rows, scores = rows[stays], scores[stays]
    return rows, scores


def among_best(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Which rows can be among the k best: those that can reach the least score that k rows are sure of."""
    if len(low) <= k:
        return np.ones(len(low), bool)
    return high >= np.partition(low, -k)[-k]


def in_windows(low: np.ndarray, high: np.ndarray, windows: np.ndarray, k: int) -> np.ndarray:
    """Which rows can be among the k best within any of the windows, given as least and greatest score."""
    stays = np.zeros(len(low), bool)
    for least, most in windows:
        possible = (high >= least) & (low <= most)
        sure = low[(low >= least) & (high <= most)]
        if len(sure) > k:
            possible &= high >= np.partition(sure, -k)[-k]
        stays |= possible
    return stays


def _columns(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    columns = np.ascontiguousarray(matrix(rows["embedding"], width).T)
    return columns, np.stack([columns.min(axis=1), columns.max(axis=1)])


def _width(*tables: pd.DataFrame) -> int:
    return max(1, *(int(table["embedding"].map(len).max()) for table in tables))


def nearest_of_same_label(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k highest scores of each anchor with other vectors of its label."""

    def search(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = _width(some, rows)
        columns, ranges = _columns(rows, width)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        found = []
        for query, label, anchor in zip(some["vec_id"], some["label"], matrix(some["embedding"], width), strict=True):
            same = (labels == label) & (ids != query)
            at, scores = scanned(anchor, columns, ranges, same, lambda low, high: among_best(low, high, k))
            best = np.lexsort((ids[at], -scores))[:k]
            found += [(query, i, s) for i, s in zip(ids[at[best]].tolist(), scores[best].tolist(), strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return nearest_in_blocks(anchors, vectors, search, k, "long")


def _negatives(some: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple]:
    """The k best rows of another label within each window of each anchor."""
    width = _width(some, rows)
    columns, ranges = _columns(rows, width)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for anchor, own in zip(matrix(some["embedding"], width), some.itertuples(), strict=True):
        windows = np.array([(x["least"], x["most"]) for x in own.positives], float)
        at, scores = scanned(
            anchor, columns, ranges, labels != own.label, lambda low, high, w=windows: in_windows(low, high, w, k)
        )
        for positive, (least, most) in zip(own.positives, windows, strict=True):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            best = inside[np.lexsort((ids[at[inside]], -scores[inside]))[:k]]
            for i, score in zip(ids[at[best]].tolist(), scores[best].tolist(), strict=True):
                yield own.vec_id, positive["vec_id"], i, positive["score"], int(score)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have vec_id, label and embedding, an array of whole numbers; other columns are ignored. Scores are inner
    products, which must stay below 2**53. An anchor's positives are the vectors of its label with the highest scores.
    For each positive come the highest scores of vectors with another label that lie within `percent` of the positive's
    score, both ends included; below zero, that holds no score. Ties go to the smaller vec_id.

    Rows with a null label, and null vectors or those that hold nulls or non-finite numbers take no part. Shorter vectors
    count as filled up with zeros, rows that repeat a vec_id count once. Empty tables, and anchors without positives or
    without vectors in the window, give no rows.
    """
    whole, asked = (
        x.select("vec_id", "label", "embedding")
        .where(F.col("label").isNotNull() & usable(F.col("embedding")))
        .dropDuplicates(["vec_id"])
        for x in (vectors, anchors)
    )
    low, high = percent
    window = F.struct(
        "vec_id",
        "score",
        F.ceil(F.col("score") * low / F.lit(100).cast("decimal(3)")).cast("long").alias("least"),
        F.floor(F.col("score") * high / F.lit(100).cast("decimal(3)")).cast("long").alias("most"),
    )
    near = nearest_of_same_label(asked, whole, positives)
    wanted = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.collect_list(window).alias("positives"))
    asked = stored(asked.join(wanted, "vec_id"), "anchors")

    shape = whole.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    size = max(1, min(BLOCK_ROWS, BLOCK_VALUES // max(1, shape["width"] or 1)))
    across, down = -(-shape["n"] // size) or 1, -(-asked.count() // size) or 1

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"), other: every})

    def meet(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pd.DataFrame(_negatives(some, rows, negatives) if len(some) and len(rows) else [], columns=names)

    found = (
        dealt(asked, "down", down, "across", across)
        .groupBy("across", "down")
        .cogroup(dealt(whole, "across", across, "down", down).groupBy("across", "down"))
        .applyInPandas(
            meet, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
        )
    )
    rank = F.expr("row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY negative_score DESC, negative_id)")
    return found.select(
        "anchor_id", "positive_id", rank.alias("rank"), "negative_id", "positive_score", "negative_score"
    ).where(F.col("rank") <= negatives)
