"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a window, the strongest response of each filter is kept,
and a softmax layer turns these into language probabilities. A text is cut into windows of one length, and its
languages' log probabilities are averaged over all windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches, release_unused
from tidemark.llm.spans import bounded_runs

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
HAS_LETTER = regex.compile(r"\p{L}").search


@dataclass
class ByteNetwork:
    """Each byte becomes a small vector; filters weigh the vectors of up to max(WIDTHS) bytes in a row."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    output: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of each stretch of bytes: window, place, values."""
        vectors = self.vectors[windows].reshape(len(windows), -1)
        return sliding_window_view(vectors, len(self.filters), axis=1)[:, :: self.vectors.shape[1]]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        patches = self.patches(windows)
        flat = patches.reshape(-1, len(self.filters)) @ self.filters
        return flat.reshape(*patches.shape[:2], -1)

    def features(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(np.concatenate([strongest, np.ones((len(strongest), 1), np.float32)], 1), 0)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        return log_softmax(self.features(self.responses(windows).max(1)) @ self.output)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def byte_windows(text: str) -> np.ndarray:
    """The whole text in windows of equal length, the last one filled up with zeros."""
    raw = text.encode()
    return np.frombuffer(raw + bytes(-len(raw) % WINDOW), np.uint8).reshape(-1, WINDOW)


def train(texts: list[str], languages: list[str], steps: int = 1000, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on one window of each text; only the places of strongest response are adjusted."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    windows = np.concatenate([byte_windows(text)[:1] for text in texts])
    truth = np.searchsorted(names, languages)
    by_language = [np.flatnonzero(truth == i) for i in range(len(names))]
    widths = np.repeat(WIDTHS, FILTERS)
    inside = (np.arange(max(WIDTHS) * DEPTH) < widths[:, None] * DEPTH).T
    shapes = (256, DEPTH), inside.shape, (len(widths) + 1, len(names))
    weights = [rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
    weights[1] *= inside
    net = ByteNetwork(names, *weights)
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    rows = np.arange(batch)
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(by_language[i]) for i in rng.integers(len(names), size=batch)])
        some = windows[pick]
        responses = net.responses(some)
        place = responses.argmax(1)
        features = net.features(np.take_along_axis(responses, place[:, None], 1)[:, 0])
        error = np.exp(log_softmax(features @ net.output))
        error[rows, truth[pick]] -= 1
        error /= batch
        back = ((error @ net.output.T) * (features > 0))[:, :-1]
        seen = net.patches(some)[rows[:, None], place]
        to_vectors = np.zeros_like(net.vectors)
        for k in range(max(WIDTHS)):
            share = back[:, :, None] * net.filters[k * DEPTH : (k + 1) * DEPTH].T
            np.add.at(to_vectors, some[rows[:, None], place + k], share)
        slopes = to_vectors, np.einsum("nf,nfk->kf", back, seen) * inside, features.T @ error
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a bounded sample: at most per_language texts of each lang, a stretch from inside each of them.

    labelled has doc_id, text and lang; rows without text or lang are left out. None if nothing is left. lang is
    expected to take few values: the sample, which the driver holds, is bounded for each of them, and their counts
    are broadcast.

    The texts with the smallest hashes are taken. Only a share of each lang that is expected to hold four times as
    many is ranked, so that the rows ranked in one task do not grow with the table.
    """
    place = F.pmod(F.col("h"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    counts = labelled.where("lang IS NOT NULL").groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    low = F.col("h").cast("double") / 2.0**64 + 0.5 <= F.lit(4.0 * per_language) / F.col("rows")
    stretches = (
        labelled.where("lang IS NOT NULL")
        .select("lang", "text", F.xxhash64("doc_id").alias("h"))
        .join(F.broadcast(counts), "lang")
        .where(low & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("text"), "h")
    )
    sample = (
        stretches.withColumn("n", F.expr("row_number() OVER (PARTITION BY lang ORDER BY h, text)"))
        .where(F.col("n") <= per_language)
        .orderBy("lang", "n")
        .toPandas()
    )
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def language_of(text: Column, model: ByteNetwork | None) -> Column:
    """A struct of the predicted language and its probability, from the whole text.

    A null text, one without a letter, and any text without a model give ("und", 0). A filter on the result does not
    make Spark predict twice.
    """
    bound_batches()

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"language": UNKNOWN, "score": 0.0}, index=texts.index)
        if model is None:
            return found
        known = np.flatnonzero([text is not None and HAS_LETTER(text) is not None for text in texts])
        for run in bounded_runs(texts.iloc[known]):
            some = known[run]
            windows = [byte_windows(texts.iat[i]) for i in some]
            first = np.cumsum([0, *map(len, windows)])[:-1]
            every = np.concatenate(windows)
            scores = np.concatenate([model.log_probabilities(every[i : i + 128]) for i in range(0, len(every), 128)])
            used = (every != 0).sum(1, keepdims=True)
            means = np.add.reduceat(scores * used, first) / np.maximum(np.add.reduceat(used, first), 1)
            chances = np.exp(log_softmax(means))
            best = chances.argmax(1)
            found.iloc[some, 0] = np.array(model.languages, object)[best]
            found.iloc[some, 1] = chances[np.arange(len(some)), best].astype(float)
        release_unused()
        return found

    # Spark copies deterministic functions into filters and predicts there once more.
    return predict.asNondeterministic()(text)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with a model trained on those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )
