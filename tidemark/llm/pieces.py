"""SentencePiece byte-pair encoding in linear time, by the last token of every prefix.

The encoding of a text's prefix ends in one certain token. A piece that ends at some place is that token if the prefix
before the piece ends in a token that stays apart from it, which depends on these two alone. So an automaton reports the
pieces that end at each place, a test of pairs picks the right one, and the table of last tokens is read backwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tidemark.llm.batches import bound_batches, release_unused
from tidemark.llm.spans import SpanCodes, bounded_runs

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
PAIRS_KEPT = 2_000_000


class PieceVocabulary:
    """The pieces of a model file: their ids, scores and automaton, and the ids of the words met so far."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        rules, kinds = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        pieces = {piece.piece: (i, piece.score) for i, piece in enumerate(model.pieces) if piece.type == kinds.NORMAL}
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        special = {kinds.USER_DEFINED, kinds.UNUSED} & {piece.type for piece in model.pieces}
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or not plain or special:
            raise ValueError(f"{path} is not a plain byte-pair model of unchanged text")
        if not model.trainer_spec.byte_fallback or any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError(f"{path} has no byte pieces, or pieces that go on after a word's end")
        self.ids = {piece: i for piece, (i, _) in pieces.items()}
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.apart: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.words = SpanCodes(self._encode_words)

    def merged(self, text: str) -> list[str]:
        """Join the neighbours whose joint piece scores highest, the leftmost first, until none is a piece."""
        parts, scores = list(text), self.scores
        while True:
            joint = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not joint:
                return parts
            i = min(joint)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two tokens gives these two again; kept in `apart`."""
        if len(self.apart) >= PAIRS_KEPT:
            self.apart.clear()
        found = self.apart[left, right] = self.merged(left + right) == [left, right]
        return found

    def tokens(self, word: str) -> list[str]:
        """The tokens of a word, in reverse: pieces, and characters that no piece covers."""
        last, apart = [""], self.apart
        for place, (piece, size) in self.automaton.iter(word):
            known = len(last) - 1
            if place < known:
                continue
            if place > known:
                last += word[known:place]
            start = place + 1 - size
            if start:
                pair = last[start], piece
                if not (apart[pair] if pair in apart else self.stay_apart(*pair)):
                    continue
            last.append(piece)
        last += word[len(last) - 1 :]
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(found[-1])
        return found

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for word in words:
            before = len(ids)
            for token in reversed(self.tokens(word.decode().replace(" ", BLANK))):
                if token in self.ids:
                    ids.append(self.ids[token])
                else:
                    ids += [self.byte_ids[byte] for byte in token.encode()]
            counts.append(len(ids) - before)
        return np.array(ids, "<u4"), np.array(counts, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has.

        No piece goes on after a word's end, so words, each with the blanks before it, are encoded apart.
        """
        raw = [f" {text.replace(BLANK, ' ')}".encode() if text else b"" for text in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        new = data == 0x20
        new[1:] &= ~new[:-1]
        new[(ends - sizes)[sizes > 0]] = True
        edges = np.append(np.flatnonzero(new), len(data))
        ids, counts = self.words.lookup(data, edges[:-1], edges[1:])
        totals = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(edges, ends)]
        return ids, np.diff(totals, prepend=0)


@lru_cache(maxsize=1)
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def encoded(text: Column, model: str) -> Column:
    """The text's token ids, without begin and end ids, as an array of int.

    Null and empty texts have none. model is the path of a file that each executor can open: a byte-pair model with byte
    pieces that leaves texts as they are, but for a blank before them. Others raise ValueError.
    """
    bound_batches()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = piece_vocabulary(model)
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            found = [vocabulary.encode(texts[run]) for run in bounded_runs(texts)]
            ids, counts = map(np.concatenate, zip(*found, strict=True)) if found else ([], [])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        release_unused()

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """The text that token ids stand for, none of them null; null for a null array."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = piece_vocabulary(model).library
        for batch in batches:
            ids, edges = batch.values.to_numpy().tolist(), batch.offsets.to_pylist()
            rows = zip(edges, edges[1:], batch.is_valid().to_pylist(), strict=False)
            yield pa.array([library.decode(ids[a:b]) if known else None for a, b, known in rows], pa.string())

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    model defaults to the piece vocabulary in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids = docs.select("doc_id", encoded(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", "ids", decoded(F.col("ids"), model).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
