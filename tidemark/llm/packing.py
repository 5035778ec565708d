"""Pack documents into token sequences of several lengths without padding.

Documents are routed by length to tiers (window lengths). Long documents fill windows of the longest tier; the
rest of each document goes to the shortest tier that holds it. Windows are packed from the longest tier down, and
the gap that a document leaves in its window is filled with documents of shorter tiers, the last of them cut to
size. Sequences of one tier are then dealt into step groups of even attention cost.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import bound_batches, release_unused
from tidemark.llm.spans import SpanCodes, bounded_runs

TOKENIZER_FILE = "word_bpe_49k.json"
TIERS = (256, 512, 1024, 2048)
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "window long, step_group long, ids binary"
)
OTHER = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]").search
SPACE, DIGIT, SIGN, LETTER = range(4)
CLASSES = np.full(256, SIGN, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[ord("0") : ord("9") + 1] = DIGIT
CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = LETTER


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers, with the ids of known words kept.

    Serves tokenizers that drop white space and letter case and end each word in a token of its own: a text's ids
    are its words' ids in a row. Words are told apart by character class in texts of ASCII and accented Latin
    letters; texts with other characters or control strings go to the tokenizer whole. So do all texts if the
    tokenizer is of another kind.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = SpanCodes(self._encode_words)
        apart, together = (
            [i for text in texts for i in self.tokenizer.encode(text, add_special_tokens=False).ids]
            for texts in (["two", "words", "12", "!"], [" Two  WORDS\n12! "])
        )
        self.by_words = apart == together and bool(self.ends_word[apart[-1]])

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes | None] = [None] * len(texts)
        raw = {}
        for i, text in enumerate(texts):
            if not self.by_words or "<|" in text or not text.isascii() and OTHER(text):
                ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                out[i] = np.array(ids, "<u4").tobytes()
            else:
                raw[i] = text.encode() + b" "
        data = in_lower_case(np.frombuffer(b"".join(raw.values()), np.uint8))
        starts, ends = word_spans(data)
        ids, counts = self.words.lookup(data, starts, ends)
        text_ends = np.cumsum(np.fromiter(map(len, raw.values()), np.int64, len(raw)))
        totals = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, text_ends)] * 4
        codes, begin = ids.tobytes(), 0
        for i, end in zip(raw, totals.tolist(), strict=True):
            out[i], begin = codes[begin:end], end
        return out

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words together, as one text, and tell them apart by their last tokens.

        A word with an apostrophe can have several such tokens, so these are encoded one by one.
        """
        ids, counts, run = [], [], []
        for word in [*words, None]:
            if word is not None and b"'" not in word:
                run.append(word)
            if run and (word is None or b"'" in word or len(run) == 10_000):
                ids.append(self._ids(b" ".join(run)))
                counts.append(np.diff(np.flatnonzero(self.ends_word[ids[-1]]), prepend=-1))
                run = []
            if word is not None and b"'" in word:
                ids.append(self._ids(word))
                counts.append([len(ids[-1])])
        return np.concatenate(ids), np.concatenate(counts)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")


def in_lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of ASCII and accented Latin letters, in lower case."""
    accented = np.zeros(len(data), bool)
    accented[1:] = data[:-1] == 0xC3
    upper = ((data >= 0x41) & (data <= 0x5A)) | (accented & (data >= 0x80) & (data <= 0x9E))
    return data + 32 * upper.astype(np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, single digits and runs of signs; what touches an apostrophe stays in one span."""
    kinds = CLASSES[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    apostrophe = data == 0x27
    joined = (apostrophe[1:] & (kinds[:-1] != SPACE)) | (apostrophe[:-1] & (kinds[1:] != SPACE))
    new[1:-1] &= ~joined
    edges = np.flatnonzero(new)
    words = kinds[edges[:-1]] != SPACE
    return edges[:-1][words], edges[1:][words]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Packer:
    """Packs the documents of one task, a block at a time; what fills no window waits for the next block.

    A piece is (length, number, doc_id, start, ids, doc_tokens).
    """

    def __init__(self, tiers: tuple[int, ...], group_size: int, first_id: int):
        self.tiers, self.group_size = sorted(tiers), group_size
        self.sequence_ids, self.group_ids, self.numbers = count(first_id), count(first_id), count()
        self.waiting: list[list[tuple]] = [[] for _ in self.tiers]

    def route(self, doc_id: int, ids: bytes) -> list[tuple[int, list[tuple]]]:
        """The document's full windows of the longest tier; its rest waits in its tier."""
        total, longest = len(ids) // 4, self.tiers[-1]
        whole = total - total % longest
        full = [
            (longest, [(longest, next(self.numbers), doc_id, at, ids[4 * at : 4 * (at + longest)], total)])
            for at in range(0, whole, longest)
        ]
        if total > whole:
            self._wait((total - whole, next(self.numbers), doc_id, whole, ids[4 * whole :], total))
        return full

    def _wait(self, piece: tuple) -> None:
        tier = next(i for i, window in enumerate(self.tiers) if piece[0] <= window)
        insort(self.waiting[tier], piece)

    def _take(self, gap: int) -> tuple | None:
        """The longest waiting piece that fits the gap, or else the shortest longer one, cut to fit."""
        for pieces in reversed(self.waiting):
            if at := bisect_right(pieces, (gap, float("inf"))):
                return pieces.pop(at - 1)
        pieces = next((x for x in self.waiting if x), None)
        if pieces is None:
            return None
        length, _, doc_id, start, ids, total = pieces.pop(0)
        self._wait((length - gap, next(self.numbers), doc_id, start + gap, ids[4 * gap :], total))
        return gap, next(self.numbers), doc_id, start, ids[: 4 * gap], total

    def pack(self) -> Iterator[tuple[int, list[tuple]]]:
        """Full windows, from the longest tier down."""
        for tier in reversed(range(len(self.tiers))):
            window = self.tiers[tier]
            while self.waiting[tier]:
                pieces, gap = [self.waiting[tier].pop()], window
                gap -= pieces[0][0]
                while gap and (piece := self._take(gap)):
                    pieces.append(piece)
                    gap -= piece[0]
                if gap:
                    for piece in pieces:
                        self._wait(piece)
                    break
                yield window, pieces

    def finish(self) -> Iterator[tuple[int, list[tuple]]]:
        """What still waits, in windows that shrink by halves until nothing is left over."""
        left = sum(piece[0] for pieces in self.waiting for piece in pieces)
        while left:
            window = min(self.tiers[-1], 1 << (left.bit_length() - 1))
            pieces, gap = [], window
            while gap:
                pieces.append(self._take(gap))
                gap -= pieces[-1][0]
            left -= window
            yield window, pieces

    def rows(self, sequences: list[tuple[int, list[tuple]]]) -> pd.DataFrame:
        """Deal sequences of one length back and forth over step groups, the costliest first."""
        out = []
        by_window: dict[int, list] = {}
        for window, pieces in sequences:
            by_window.setdefault(window, []).append((sum(x[0] ** 2 for x in pieces), pieces))
        for window, found in by_window.items():
            found.sort(key=lambda x: -x[0])
            groups = [next(self.group_ids) for _ in range(-(-len(found) // self.group_size))]
            turns = groups + groups[::-1]
            for i, (_, pieces) in enumerate(found):
                sequence, offset = next(self.sequence_ids), 0
                for length, _, doc_id, start, ids, total in pieces:
                    group = turns[i % len(turns)]
                    out.append((doc_id, start, length, total, sequence, offset, window, group, ids))
                    offset += length
        return pd.DataFrame(out, columns=[x.split()[0] for x in PIECES.split(", ")])


def pack_documents(
    docs: DataFrame, tokenizer: str, *, tiers: tuple[int, ...] = TIERS, end_id: int = 1, group_size: int = 8
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, and its token ids.

    docs has doc_id and text; other columns are ignored. Every token lies in exactly one piece, each document ends
    in end_id, and a null or empty text is that token alone. Repeated rows are packed as often as they occur. An
    empty table gives no rows. tiers are powers of two. tokenizer is the path of a tokenizer file that each
    executor can open. Sequences are full: window is their length, and only the last ones of a task are shorter
    than the shortest tier. step_group names sequences of one length to train on in one step. Each task packs the
    documents that it reads, without a shuffle.
    """
    bound_batches()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = Packer(tiers, group_size, TaskContext.get().partitionId() << 40)
        for frame in frames:
            for run in bounded_runs(frame["text"]):
                some = frame.iloc[run]
                full = []
                texts = [text or "" for text in some["text"]]
                for doc_id, ids in zip(some["doc_id"].tolist(), encoder.encode(texts), strict=True):
                    full += packer.route(doc_id, ids + end)
                yield packer.rows(full + list(packer.pack()))
        yield packer.rows(list(packer.finish()))
        release_unused()

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids.

    tokenizer defaults to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )
