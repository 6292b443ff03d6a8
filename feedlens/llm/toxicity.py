"""Score the toxicity of texts with a support vector machine on a string kernel.

Two words are similar if they share many subsequences of three characters,
the more so the closer these lie together. An insult with characters put in
between, or with an unusual ending, stays close to the plain one. The machine
learns which words make a text toxic although only whole texts are labelled:
it takes the most telling word of each toxic text as an example, and the most
toxic-looking word of each clean text as a counterexample, and starts over.

Kernel values against a few landmark words stand for the full kernel (Nyström
approximation). The trained sum over landmarks is linear in the subsequences,
so it becomes one table of their weights, and scoring looks them up.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name, in_small_batches
from feedlens.llm.labels import is_held_out, training_texts
from feedlens.llm.words import SPACED, text_slices

#: Subsequences may stretch over this many characters; each one skipped takes from their weight.
SPAN, DECAY = 6, 0.7
LANDMARKS, TURNS = 96, 5
#: Labelled documents to learn from. The driver holds their words.
TRAINING_ROWS = 5_000
#: Longer texts are scored but not learned from, since the driver holds the texts to learn from.
TRAINING_BYTES = 50_000
TOXIC = 0.5

_SIZE, _START = 64, 37
_CODES = np.zeros(256, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[48:58] = np.arange(27, 37)
_CODES[128:] = 38 + (np.arange(128) & 31) % 26  # capitals beyond ASCII mostly differ from small letters in another bit
_GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


@dataclass
class Words:
    """Words of several texts, each as a start mark and its letters and digits, one after the other."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # the text each word belongs to

    @property
    def norm(self) -> np.ndarray:
        """The length of a word's feature vector if no subsequence repeats, but for a constant."""
        return np.sqrt(np.maximum(self.ends - self.starts - 2, 1))


def split_words(texts: list[bytes]) -> Words:
    """What lies between white space, without punctuation. Single characters in a row are one word."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    data = np.frombuffer(b"".join(b"  " + t for t in texts), np.uint8)
    within = (SPACED[data] != 0).astype(np.int8)
    edges = np.flatnonzero(np.diff(within, prepend=0, append=0))
    starts, ends = edges[0::2], edges[1::2]
    single = ends - starts == 1
    spelled = np.zeros(len(starts), bool)
    spelled[1:] = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1)
    marks = starts[~spelled] - 1
    codes = _CODES[data]
    codes[marks] = _START
    kept = np.concatenate([[0], np.cumsum(codes > 0)])
    starts = kept[marks]
    return Words(codes[codes > 0], starts, np.append(starts[1:], kept[-1]), np.searchsorted(np.cumsum(sizes), marks, "right"))


def _subsequences(words: Words):
    """For each pattern of gaps: every start's subsequence as a number, whether it lies within a word, and its weight."""
    c, n = words.codes, len(words.codes)
    room = np.repeat(words.ends, words.ends - words.starts) - np.arange(n)
    for a, b in _GAPS:
        if b < n:
            yield (c[:-b] * _SIZE + c[a : n - b + a]) * _SIZE + c[b:], room[:-b] > b, DECAY ** (b - 2)


def kernel_sums(words: Words, table: np.ndarray) -> np.ndarray:
    """For each word, the sum of the table's values over its subsequences."""
    total = np.zeros(len(words.codes), np.float32)
    for number, valid, weight in _subsequences(words):
        total[: len(number)] += table[number] * valid * np.float32(weight)
    return np.add.reduceat(total, words.starts) / words.norm if len(total) else total


def _landmark_tables(words: Words) -> np.ndarray:
    """The feature vector of each word, one row per word."""
    tables = np.zeros((len(words.starts), _SIZE**3), np.float32)
    owner = np.repeat(np.arange(len(words.starts)), words.ends - words.starts)
    for number, valid, weight in _subsequences(words):
        np.add.at(tables, (owner[: len(number)][valid], number[valid]), weight)
    return tables / words.norm[:, None].astype(np.float32)


def _fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps. The last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        xs, cs = x[inside], cost * weight[inside, None]
        new = np.linalg.solve(ridge + xs.T @ (xs * cs), xs.T @ (y[inside] * cs[:, 0]))
        if np.allclose(new, w, atol=1e-8):
            break
        w = (w + new) / 2 if _ > 15 else new
    return w


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float
    document: np.ndarray

    def margins(self, words: Words) -> np.ndarray:
        return kernel_sums(words, self.table) + self.bias

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """What a text's words say together: the strongest, the sum of all toxic ones, and their share."""
        words = split_words(texts)
        margins = self.margins(words)
        first = np.searchsorted(words.text, np.arange(len(texts) + 1))
        toxic = np.concatenate([[0], np.cumsum(np.maximum(margins + 0.5, 0), dtype=float)])
        toxic, count = toxic[first[1:]] - toxic[first[:-1]], np.diff(first)
        most = [margins[a:b].max(initial=-2.0) for a, b in zip(first, first[1:], strict=False)]
        return np.column_stack([most, np.log1p(toxic), 10 * toxic / (10 + count), np.ones(len(texts))])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.evidence(texts) @ self.document)))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w), -2, 2)
    return w


def with_insertions(word: bytes) -> list[bytes]:
    """The word with one more letter at each inner place."""
    return [word[:i] + b"x" + word[i:] for i in range(2, len(word))]


def fit_toxicity_model(texts: list[bytes], label: np.ndarray) -> ToxicityModel:
    """Learn from labelled texts. With labels of one kind only, or none, every score is the smoothed share of ones."""
    share = (label.sum() + 1) / (len(label) + 2)
    model = ToxicityModel(np.zeros(_SIZE**3, np.float32), 0.0, np.array([0, 0, 0, np.log(share / (1 - share))]))
    own = [set(t.lower().split()) for t in texts]
    if len(np.unique(label)) < 2 or not any(own):
        return model
    clean, toxic = (Counter(w for words, y in zip(own, label, strict=True) if y == kind for w in words) for kind in (0, 1))
    vocabulary = sorted(clean | toxic)
    number = {w: i for i, w in enumerate(vocabulary)}
    members = [np.fromiter((number[w] for w in words), np.int64, len(words)) for words in own]
    filled = [i for i, m in enumerate(members) if len(m)]
    del own, number
    some, many = (np.array([c[w] for w in vocabulary], float) for c in (clean, toxic))
    # To begin with, a word is as telling as its share of toxic texts exceeds that of clean ones.
    margin = np.log((many + 0.1) / label.sum()) - np.log((some + 0.5) / (len(label) - label.sum()))
    y = np.where(label[filled] > 0, 1.0, -1.0)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    common = np.argsort(-some, kind="stable")[: LANDMARKS // 4]
    examples = [([vocabulary[i] for i in common], -np.ones(len(common)), np.full(len(common), 0.5))]
    for turn in range(TURNS):
        witness = np.array([members[i][np.argmax(margin[members[i]])] for i in filled])
        telling = [(vocabulary[i], n) for i, n in Counter(witness[y > 0]).most_common(LANDMARKS - len(common))]
        if turn == 0:
            tables = _landmark_tables(split_words([*(w for w, _ in telling), *examples[0][0]]))
            values, vectors = np.linalg.eigh(np.asarray(tables @ tables.T, float))
            root = vectors / np.sqrt(np.maximum(values, 1e-3))
        # Counterexamples of earlier turns stay, so that words once told apart remain so.
        chosen = y < 0
        examples.append(([vocabulary[i] for i in witness[chosen]], y[chosen], weight[chosen]))
        toxic_words = [vocabulary[i] for i in witness[~chosen]]
        altered = [(x, n / len(w)) for w, n in telling if n > 1 for x in with_insertions(w)]
        positive = (
            [*toxic_words, *(x for x, _ in altered)],
            np.ones(len(toxic_words) + len(altered)),
            np.concatenate([weight[~chosen], [weight.max() * n for _, n in altered]]),
        )
        words, sign, cost = (np.concatenate(x) for x in zip(*examples, positive, strict=True))
        used, where = np.unique(words, return_inverse=True)
        used = split_words(used.tolist())
        x = np.column_stack([np.column_stack([kernel_sums(used, t) for t in tables]) @ root, np.ones(len(used.starts))])
        w = _fit_margin(x[where], sign, cost)
        model.table, model.bias = ((root @ w[:-1]) @ tables).astype(np.float32), float(w[-1])
        margin = np.concatenate(
            [model.margins(split_words(vocabulary[i : i + 50_000])) for i in range(0, len(vocabulary), 50_000)]
        )
    seen = np.concatenate([model.evidence(texts[i : i + 200]) for i in range(0, len(texts), 200)])
    model.document = _fit_logistic(seen, label)
    return model


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, longest: int = TRAINING_BYTES
) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents of up to ``longest`` bytes, which the driver has to hold."""
    sample = training_texts(documents, labels, "toxic", rows, longest).collect()
    return fit_toxicity_model([r["text"].encode() for r in sample], np.array([r["label"] for r in sample], float))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "score", text_column: str = "text"
) -> DataFrame:
    """Add ``name``, the probability that a text is toxic. A null text counts as empty; both have a score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.score(part) for part in text_slices(texts)] or [[]]))

    return in_small_batches(documents).withColumn(name, score(F.col(text_column)))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = TOXIC) -> DataFrame:
    """The documents whose toxicity score stays under ``threshold``, with their columns unchanged."""
    score = free_name(documents, "score")
    scored = score_toxicity(documents, train_toxicity_model(documents, labels), score)
    return scored.filter(F.col(score) < threshold).drop(score)


def toxicity_report(spark, root: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_toxicity_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    toxic = (F.col("score") >= TOXIC).cast("int")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", toxic.alias("predicted"))
