"""Group near-duplicate documents by ProbMinHash signatures.

A document is a weighted set of word shingles. Each shingle sends arrivals at a rate of its weight to random places
of the signature, and each place keeps the shingle that arrives first; a shingle stops as soon as all places have
earlier arrivals. Two signatures agree in a place with a probability equal to the documents' probability Jaccard
similarity. A document that repeats shingles has a second signature with equal weights, whose places agree with a
probability equal to the similarity of the plain sets. Documents that agree in a whole band of places fall into one
cluster, and the clusters' documents are compared by their full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches, release_unused
from tidemark.llm.components import connected_components
from tidemark.llm.spans import bounded_runs, mix, ranges, span_hashes
from tidemark.llm.stored import stored

WORDS = 5
SIMILARITY = 0.8
BANDS = 30
BAND_ROWS = 6
BLOCK_SHINGLES = 400_000
BROADCAST_IDS = 500_000
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and count of each distinct shingle of each text, by text.

    Words are separated by white space. A text of fewer words is one shingle, and one without words has none.
    """
    raw = [text.encode() + b" " for text in texts]
    data = np.frombuffer(b" " + b"".join(raw), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(data, starts, ends)
    text_ends = np.searchsorted(starts, 1 + np.cumsum([len(x) for x in raw]))
    in_text = np.diff(text_ends, prepend=0)
    counts = np.where(in_text > 0, np.maximum(in_text - words + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), counts)
    first = ranges(text_ends - in_text, counts)
    found = span_hashes(hashes, first, np.minimum(first + words, text_ends[text]))
    _, at, times = np.unique(found + mix(text.astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(text[at], kind="stable")
    return found[at[order]], text[at[order]], times[order]


def signatures(elements: np.ndarray, sets: np.ndarray, weights: np.ndarray, n_sets: int, places: int) -> np.ndarray:
    """ProbMinHash: for each set and place, the element that arrives first there, as 32 bits."""
    best = np.full(n_sets * places, NEVER)
    time, turn = np.zeros(len(elements)), 0
    while len(elements):
        turn += 1
        random = mix(elements + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log1p(-(random >> np.uint64(11)) * 2.0**-53) / weights
        place = ((mix(random) >> np.uint64(32)) * np.uint64(places)) >> np.uint64(32)
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(best, sets * places + place.astype(np.int64), arrival | (elements & np.uint64(0xFFFFFFFF)))
        stays = arrival <= best.reshape(n_sets, places).max(1)[sets]
        elements, sets, weights, time = elements[stays], sets[stays], weights[stays], time[stays]
    return (best & np.uint64(0xFFFFFFFF)).reshape(n_sets, places)


def band_keys(texts: list[str], words: int, bands: int, rows: int) -> list[np.ndarray]:
    """Keys of the bands of each text with words; equal keys mean equal places in that band.

    Weights lower the similarity of texts that repeat the same shingles differently often, so bands with equal weights
    are there for each text. Without repeated shingles both are the same.
    """
    elements, sets, counts = shingles(texts, words)

    def keyed(chosen: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full, number = np.unique(sets[chosen], return_inverse=True)
        signature = signatures(elements[chosen], number, weights[chosen], len(full), bands * rows)
        keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(full), bands))
        for values in signature.reshape(len(full), bands, rows).transpose(2, 0, 1):
            keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + values)
        return full, keys.view(np.int64)

    out = [np.zeros(0, np.int64)] * len(texts)
    repeats = np.bincount(sets[counts > 1], minlength=len(texts)) > 0
    for full, keys in (keyed(np.full(len(sets), True), np.ones(len(sets))), keyed(repeats[sets], 1 + np.log(counts))):
        for i, row in zip(full.tolist(), keys, strict=True):
            out[i] = np.union1d(out[i], row) if len(out[i]) else row
    return out


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, least: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all that are linked, as positions in left + right.

    With right, only pairs of one left and one right set are compared; pairs that earlier ones join are skipped.
    """
    every = [*left, *(right or [])]
    sizes = np.fromiter(map(len, every), np.int64, len(every))
    codes = np.unique(np.concatenate(every), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    begin = len(left) if right is not None else 0
    others, offsets = codes[ends[begin] - sizes[begin] :], (ends - sizes)[begin:] - (ends[begin] - sizes[begin])
    marked = np.zeros(codes.max() + 1, np.uint8)
    group = np.arange(len(every))
    out = []
    for i in range(len(left)):
        size = sizes[begin:]
        possible = (np.minimum(size, sizes[i]) >= least * np.maximum(size, sizes[i])) & (group[begin:] != group[i])
        if right is None:
            possible[: i + 1] = False
        if not possible.any():
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[others], offsets, dtype=np.int64)
        marked[own] = 0
        for j in np.flatnonzero(possible & (shared >= least * (size + sizes[i] - shared) - 1e-9)) + begin:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((i, int(j)))
    return out


def verified_links(texts: DataFrame, members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) between the similar texts of each cluster, enough to join all that are linked.

    texts has doc_id and text, members doc_id and cluster. A large cluster is dealt into blocks, and each pair of
    blocks is compared in a task of its own.
    """
    known = F.broadcast(members) if members.count() <= BROADCAST_IDS else members

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (frame.iloc[run] for frame in frames for run in bounded_runs(frame["text"])):
            hashes, number, _ = shingles(some["text"].tolist(), words)
            parts = np.split((hashes >> np.uint64(32)).astype("<u4"), np.cumsum(np.bincount(number, minlength=len(some)))[:-1])
            yield some[["doc_id", "cluster"]].assign(shingles=[np.unique(x).tobytes() for x in parts])

    full = stored(texts.join(known, "doc_id").mapInPandas(sets, "doc_id long, cluster long, shingles binary"), "shingles")
    blocks = full.groupBy("cluster").agg(
        F.ceil(F.sum(F.length("shingles") / 4) / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("n")
    )
    dealt = (
        full.join(blocks.where("n > 1").select("cluster", F.greatest("blocks", F.lit(1)).alias("blocks")), "cluster")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "doc_id", "cluster", "shingles", "own", F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )

    def compare(some: pd.DataFrame) -> pd.DataFrame:
        low, high = some["low"].iat[0], some["high"].iat[0]
        sides = [some[some["own"] == x] for x in ([low, high] if low != high else [low])]
        left, *right = ([np.frombuffer(x, "<u4") for x in side["shingles"]] for side in sides)
        ids = np.concatenate([side["doc_id"].to_numpy() for side in sides])
        pairs = similar_pairs(left, right[0] if right else None, similarity) if all(map(len, sides)) else []
        return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]})

    # Without this, the rows would stay dealt by cluster alone, and a large one in a single task.
    key = ["cluster", "low", "high"]
    return dealt.repartition(*key).groupBy(key).applyInPandas(compare, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, *, words: int = WORDS, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """doc_id and class_id of each row of docs (doc_id, text; other columns are ignored).

    A class is joined by links between texts that are equal or whose sets of shingles have at least this Jaccard
    similarity; class_id is its smallest doc_id. A document without such a link is a class of its own, and so is
    one with a null text. Texts without words are only linked to equal texts. Repeated rows give a row each, and an
    empty table gives none. With the default bands, a pair at the least similarity is missed once in 10,000 times.
    """
    bound_batches()
    named = docs.select("doc_id", "text", F.coalesce(F.md5("text"), F.concat(F.lit("-"), "doc_id")).alias("copy"))

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (frame.iloc[run] for frame in frames for run in bounded_runs(frame["text"])):
            texts = [text or "" for text in some["text"]]
            yield some[["doc_id", "copy"]].assign(bands=band_keys(texts, words, bands, rows))
        release_unused()

    signed = stored(named.mapInPandas(keys, "doc_id long, copy string, bands array<long>"), "signatures")
    copies = stored(signed.groupBy("copy").agg(F.min("doc_id").alias("first")), "copies")
    firsts = signed.join(copies, [signed["copy"] == copies["copy"], signed["doc_id"] == copies["first"]], "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("key"))
    least = banded.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most")
    shared = banded.join(least.select("key", "b"), "key").select(F.col("doc_id").alias("a"), "b")
    clusters = stored(connected_components(shared), "clusters").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster")
    )
    links = verified_links(docs.where("text IS NOT NULL").select("doc_id", "text"), clusters, words, similarity)
    classes = connected_components(links).select(F.col("node").alias("first"), "component")
    classed = copies.join(classes, "first", "left").select("copy", F.coalesce("component", "first").alias("class_id"))
    return signed.select("doc_id", "copy").join(classed, "copy").select("doc_id", "class_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
