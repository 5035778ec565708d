"""Byte-level BPE: encode texts by a ranked vocabulary and decode ids to bytes.

A text is split into words; merges are folded over the bytes of each distinct word, the lowest rank first, and the
ids are kept for all later occurrences. Decoding concatenates the pieces that the ids stand for.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches, release_unused
from tidemark.llm.spans import SpanCodes, bounded_runs, ranges

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
OTHER = regex.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]|'").search
LONG_WORD = 100  # bytes; below, looking through all pairs is faster than a heap
SPACE, DIGIT, SIGN, LETTER = range(4)
CLASSES = np.full(256, SIGN, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[ord("0") : ord("9") + 1] = DIGIT
CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = LETTER


class ByteVocabulary:
    """Pieces with their ranks, which are their ids, and the ids of the words met so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        pieces = [b""] * size
        for piece, rank in self.ranks.items():
            pieces[rank] = piece
        self.lengths = np.fromiter(map(len, pieces), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.words = SpanCodes(self._encode_words)

    def merged(self, word: bytes) -> list[int]:
        """Join the neighbours whose joint piece ranks lowest, the leftmost first, until none is a piece."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        if len(word) > LONG_WORD:
            return self._merged_long(word)
        parts = [word[i : i + 1] for i in range(len(word))]
        none = len(self.lengths)
        joint = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while joint and (least := min(joint)) < none:
            i = joint.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(joint):
                joint[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[part] for part in parts]

    def _merged_long(self, word: bytes) -> list[int]:
        """The same for a long word, in n log n steps: pairs of neighbours wait in a heap.

        The piece from i on ends at ends[i], where the next one starts; 0 marks a piece that was joined to another."""
        n, ranks = len(word), self.ranks
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, i, end = heappop(pairs)
            middle = ends[i]
            if not middle or middle == n or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            fresh = [(before[i], end)] if i else []
            if end < n:
                before[end] = i
                fresh.append((i, ends[end]))
            for start, stop in fresh:
                if (rank := ranks.get(word[start:stop])) is not None:
                    heappush(pairs, (rank, start, stop))
        return [ranks[word[i:end]] for i, end in enumerate(ends) if end]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.merged(word) for word in words]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), "<u4", int(counts.sum())), counts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        raw = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        new = word_starts(data, ends)
        for text, size, end in zip(texts, map(len, raw), ends.tolist(), strict=True):
            if "'" in text or not text.isascii() and OTHER(text):
                new[end - size : end] = False
                sizes = [len(word.encode()) for word in WORDS.findall(text)]
                new[end - size + np.cumsum([0, *sizes[:-1]])] = True
        edges = np.append(np.flatnonzero(new), len(data))
        ids, counts = self.words.lookup(data, edges[:-1], edges[1:])
        totals = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(edges, ends)] * 4
        codes = ids.tobytes()
        return [codes[a:b] for a, b in zip([0, *totals[:-1].tolist()], totals.tolist(), strict=True)]

    def decode(self, ids: bytes) -> bytes:
        at = np.frombuffer(ids, "<u4")
        return self.bytes[ranges(self.starts[at], self.lengths[at])].tobytes()


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words begin in joined texts of ASCII and accented Latin letters without apostrophes.

    A word is a run of letters, digits or signs with one blank before it, if there is one. The last white space
    before a word stands apart from the white space before it.
    """
    kinds = CLASSES[data]
    new = np.ones(len(data), bool)
    if not len(data):
        return new
    first = np.zeros(len(data) + 1, bool)
    first[0] = first[ends] = True
    space, blank = kinds == SPACE, data == 0x20
    last_space = np.append(~space[1:], False) & ~first[1:]
    new[1:] = np.where(
        space[1:], ~space[:-1] | last_space[1:], np.where(space[:-1], ~blank[:-1], kinds[1:] != kinds[:-1])
    )
    return new | first[:-1]


@lru_cache(maxsize=1)
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def encoded(text: Column, ranks: str) -> Column:
    """The text's token ids, as little-endian unsigned 32-bit integers in a row.

    Null and empty texts have none. ranks is the path of a rank file that each executor can open: a piece in
    base64 and its rank in each line, with all 256 bytes among the pieces. No text is read as a control string.
    """
    bound_batches()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = byte_vocabulary(ranks)
        for texts in batches:
            found = []
            for run in bounded_runs(texts):
                found += vocabulary.encode([text or "" for text in texts.iloc[run]])
            yield pd.Series(found, dtype=object)
        release_unused()

    return encode(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = byte_vocabulary(ranks)
        for found in batches:
            yield pd.Series([None if x is None else vocabulary.decode(x) for x in found], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them.

    ranks defaults to the byte vocabulary in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids = docs.select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", "ids", decoded(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
