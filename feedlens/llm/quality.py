"""Score the quality of texts with a generalised additive model with pairwise interactions.

A text is described by a few shares and averages of its characters and words.
Training boosts shallow trees on one feature at a time, in turns, and then on
pairs of features. A tree on binned features only adds to the cells it covers,
so the model is one table per feature and per pair, and a score is a sum of
looked-up values.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.frames import free_name, in_small_batches
from feedlens.llm.labels import SAMPLE_ROWS, is_held_out, training_texts
from feedlens.llm.words import SPACED, hash_words, text_slices

BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1
#: A document is good from this score on.
GOOD = 0.3

FEATURES = (
    "log_bytes",
    "log_words",
    "bytes_per_word",
    "upper_case",
    "digits",
    "full_stops",
    "other_marks",
    "line_ends",
    "words_without_letters",
    "words_ending_in_marks",
    "repeats_previous_word",
    "distinct_words",
    "longest_repeat",
)


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    batch = hash_words(texts, SPACED)
    raw = np.frombuffer(batch.text, np.uint8)
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122) | (raw >= 128)
    digit = (raw >= 48) & (raw <= 57)
    stop = np.isin(raw, np.frombuffer(b".,;:'", np.uint8))
    mark = (raw > 32) & ~letter & ~digit & ~stop
    upper, line = (raw >= 65) & (raw <= 90), raw == 10

    low, high = batch.offsets[:-1], batch.offsets[1:]
    size = np.maximum(high - low, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[high] - total[low]) / size

    letters = np.concatenate([[0], np.cumsum(letter, dtype=np.int64)])
    bare = letters[batch.ends] == letters[batch.starts]
    marked = mark[batch.ends - 1] & ~bare if len(batch.ends) else bare
    again = np.zeros(len(batch.hashes), bool)
    again[1:] = batch.hashes[1:] == batch.hashes[:-1]
    first, last = batch.first[:-1], batch.first[1:]
    again[first[first < last]] = False
    words = np.maximum(last - first, 1)

    def word_share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[last] - total[first]) / words

    distinct = np.array([len(np.unique(batch.hashes[a:b])) for a, b in zip(first, last, strict=True)])
    # Position minus the last position that starts a new run gives the length of each run of one word.
    place = np.arange(len(again))
    run = place - np.maximum.accumulate(np.where(again, 0, place)) if len(again) else place
    longest = np.array([run[a:b].max(initial=0) for a, b in zip(first, last, strict=True)])
    return np.column_stack(
        [
            np.log1p(high - low - 1),
            np.log1p(last - first),
            size / words,
            share(upper),
            share(digit),
            share(stop),
            share(mark),
            share(line),
            word_share(bare),
            word_share(marked),
            word_share(again),
            distinct / words,
            np.log1p(longest),
        ]
    )


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values of a tree of up to ``leaves`` leaves over ordered bins, from the bins' summed gradients and weights."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best, where = 1e-9, None
        for a, b in zip(cuts, cuts[1:], strict=False):
            k = np.arange(a + 1, b)
            if len(k):
                left = (g[k] - g[a]) ** 2 / (w[k] - w[a] + 1)
                right = (g[b] - g[k]) ** 2 / (w[b] - w[k] + 1)
                gain = left + right - (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
                if gain.max() > best:
                    best, where = gain.max(), k[np.argmax(gain)]
        if where is None:
            break
        cuts = sorted([*cuts, int(where)])
    values = [(g[b] - g[a]) / (w[b] - w[a] + 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.repeat(values, np.diff(cuts))


@dataclass
class AdditiveModel:
    """Edges of the bins, and the value that each bin or pair of bins adds to the log-odds."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        b = self.bins(features)
        total = self.base + self.tables[np.arange(b.shape[1]), b].sum(axis=1)
        for table, (i, j) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[b[:, i] * PAIR_BINS // BINS, b[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Learn the tables. With labels of one kind only, or none, every score is the smoothed share of ones."""
    n, m = features.shape
    share = (label.sum() + 1) / (n + 2)
    steps = np.arange(1, BINS) / BINS
    edges = [np.unique(np.quantile(features[:, k], steps)) if n else np.empty(0) for k in range(m)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((m, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(label)) < 2:
        return model
    b = model.bins(features)
    total = np.full(n, model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(m):
            g, w = slopes()
            step = RATE * _shallow_tree(np.bincount(b[:, k], g, BINS), np.bincount(b[:, k], w, BINS))
            model.tables[k] += step
            total += step[b[:, k]]

    coarse = b * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(m), 2)}
    g, w = slopes()
    gain = {
        pair: (np.bincount(c, g, PAIR_BINS**2) ** 2 / (np.bincount(c, w, PAIR_BINS**2) + 1)).sum()
        for pair, c in cells.items()
    }
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for table, pair in zip(model.pair_tables, model.pairs, strict=True):
            g, w = slopes()
            grid = [np.bincount(cells[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in (g, w)]
            rows = _shallow_tree(grid[0].sum(axis=1), grid[1].sum(axis=1), 2)
            step = np.empty((PAIR_BINS, PAIR_BINS))
            for value in np.unique(rows):  # split once by the first feature, then each side by the second
                side = rows == value
                step[side] = RATE * _shallow_tree(grid[0][side].sum(axis=0), grid[1][side].sum(axis=0), 2)
            table += step
            total += step.reshape(-1)[cells[pair]]
    return model


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    rows = [row for part in text_slices(texts) for row in text_features(part)]
    return pa.array(rows, pa.list_(pa.float64()))


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents, of which only the features reach the driver."""
    sample = training_texts(in_small_batches(documents), labels, "quality", rows).select(_features("text"), "label").collect()
    features = np.array([r[0] for r in sample], float).reshape(-1, len(FEATURES))
    return fit_additive_model(features, np.array([r[1] for r in sample], float))


def score_quality(documents: DataFrame, model: AdditiveModel, name: str = "score", text_column: str = "text") -> DataFrame:
    """Add ``name``, the probability that a text is good. A null text counts as empty; both have a score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(text_features(part)) for part in text_slices(texts)] or [[]]))

    return in_small_batches(documents).withColumn(name, score(F.col(text_column)))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = GOOD) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with their columns unchanged."""
    score = free_name(documents, "score")
    scored = score_quality(documents, train_quality_model(documents, labels), score)
    return scored.filter(F.col(score) >= threshold).drop(score)


def quality_report(spark, root: str) -> DataFrame:
    """Quality score of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_quality(documents, model)
    good = (F.col("score") >= GOOD).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))
