"""Document quality from line labels of a linear-chain conditional random field.

Each line gets surface features of its own and of the lines beside it, and the field labels every
line good or bad, with weights for how labels follow each other. A document's score is the mean of
its lines' probabilities of being good, weighted by their length. The field learns from documents
with a known label, which all their lines take on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.shingles import mix, word_spans

#: The field is fitted on at most this many labelled documents, chosen by hash, and lines of each.
TRAIN_DOCUMENTS = 4000
TRAIN_LINES = 500
#: Longer documents give runs of so many neighbouring lines, one from each equal part of the text.
RUN_LINES = 20
#: A document is good from this score on.
GOOD_FROM = 0.3
#: Every fifth document by checksum of its id is held out from training.
HOLDOUT = 5

FEATURES = 8
_KIND = np.zeros((256, 4), np.int32)
_KIND[ord("A") : ord("Z") + 1, 0] = 1
_KIND[ord("a") : ord("z") + 1, 1] = 1
_KIND[0x80:, 1] = 1
_KIND[ord("0") : ord("9") + 1, 2] = 1
_KIND[0x21:0x7F, 3] = 1 - _KIND[0x21:0x7F, :3].sum(axis=1)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, lengths in bytes) of the lines of a text; null counts as one empty line."""
    data, starts, hashes = word_spans(text)
    ends = np.append(np.flatnonzero(data == 0x0A), len(data))
    begins = np.append(0, ends[:-1] + 1)
    counts = np.zeros((len(data) + 1, 4), np.int32)
    np.cumsum(_KIND[data], axis=0, out=counts[1:])
    upper, lower, digits, symbols = (counts[ends] - counts[begins]).T.astype(float)
    first, last = np.searchsorted(starts, begins), np.searchsorted(starts, ends)
    repeats = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1])))[: len(hashes) + 1]
    words, solid = np.maximum(last - first, 1), np.maximum(upper + lower + digits + symbols, 1)
    lengths = (ends - begins).astype(float)
    found = np.stack(
        [np.log1p(lengths), upper / np.maximum(upper + lower, 1), digits / solid, symbols / solid, symbols / words,
         np.minimum(solid / words, 50) / 10, (repeats[last] - repeats[first]) / words, lengths == 0], axis=1)
    return found, lengths


def _with_neighbours(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it in its document."""
    ends = np.cumsum(sizes)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[ends - sizes], after[ends - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], axis=1)


@dataclass
class LineField:
    """The fitted field: feature scaling, weights towards "good" and label transitions (bad 0, good 1)."""

    centre: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    spread: np.ndarray = field(default_factory=lambda: np.ones(FEATURES))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3 * FEATURES + 1))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def _inputs(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _with_neighbours((features - self.centre) / self.spread, sizes)

    def _messages(self, inputs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Line scores and the forward and backward log messages, all documents stepping together."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        scores = np.stack([np.zeros(len(inputs)), inputs @ self.weights], axis=1)
        forward, backward = scores.copy(), np.zeros_like(scores)
        steps = [starts[: np.searchsorted(-sizes, -t, "left")] + t for t in range(1, sizes[0])]
        for at in steps:
            forward[at] += np.logaddexp(forward[at - 1, :1] + self.moves[0], forward[at - 1, 1:] + self.moves[1])
        for at in reversed(steps):
            later = scores[at] + backward[at]
            backward[at - 1] = np.logaddexp(later[:, :1] + self.moves[:, 0], later[:, 1:] + self.moves[:, 1])
        return scores, forward, backward, np.concatenate([np.zeros(0, int), *steps])

    def good(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each line's probability of being good; ``sizes`` are the documents' line counts."""
        _, forward, backward, _ = self._messages(self._inputs(features, sizes), sizes)
        odds = forward + backward
        return 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500)))

    @classmethod
    def fit(cls, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.05, decay: float = 1e-3) -> LineField:
        """Maximise the labels' likelihood by adaptive gradient steps, with shrinkage of all weights."""
        found = cls(features.mean(axis=0), features.std(axis=0) + 1e-6)
        inputs, truth = found._inputs(features, sizes), np.repeat(labels, sizes)
        n, parts = len(sizes), len(found.weights)
        values, mean, square = np.zeros(parts + 4), np.zeros(parts + 4), np.zeros(parts + 4)
        # Long documents count no more than short ones.
        share = np.repeat(1 / sizes, sizes)
        for k in range(1, rounds + 1):
            found.weights, found.moves = values[:parts], values[parts:].reshape(2, 2)
            scores, forward, backward, inner = found._messages(inputs, sizes)
            odds = forward + backward
            good = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500)))
            pairs = forward[inner - 1][:, :, None] + found.moves + (scores + backward)[inner][:, None, :]
            pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            pairs[np.arange(len(inner)), truth[inner], truth[inner]] -= 1
            slope = np.append(((truth - good) * share) @ inputs, -np.tensordot(share[inner], pairs, 1).ravel()) / n - decay * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            values = values + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-9)
        found.weights, found.moves = values[:parts], values[parts:].reshape(2, 2)
        return found


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % HOLDOUT == 0


def training_lines(lines: int, key: int) -> np.ndarray:
    """The lines of a document to learn from: all, or runs spread over the whole text at places that ``key`` chooses."""
    if lines <= TRAIN_LINES:
        return np.arange(lines)
    runs = TRAIN_LINES // RUN_LINES
    edges = np.arange(runs + 1) * lines // runs
    room = (np.diff(edges) - RUN_LINES + 1).astype(np.uint64)
    starts = edges[:-1] + (mix(np.arange(runs, dtype=np.uint64) + np.uint64(key)) % room).astype(np.int64)
    return (starts[:, None] + np.arange(RUN_LINES)).ravel()


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _flat_features(keys: pa.Array, texts: pa.Array) -> pa.Array:
    found = []
    for key, text in zip(keys.to_numpy().view(np.uint64), texts, strict=True):
        features = line_features(text.as_py())[0]
        found.append(features[training_lines(len(features), key)].ravel())
    return pa.array(found, pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> LineField:
    """Fit the field on up to ``documents`` rows of ``labels`` (doc_id, quality 0 or 1) not held out.

    Only the sampled documents' line features reach the driver. Without both labels in the sample
    the field is blank and scores every document 0.5.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", _flat_features(F.xxhash64("doc_id"), "text").alias("features"))
    rows = rows.toArrow()
    quality = rows["quality"].to_numpy().astype(int)
    if len(np.unique(quality)) < 2:
        return LineField()
    parts = [part.values.to_numpy().reshape(-1, FEATURES) for part in rows["features"]]
    return LineField.fit(np.concatenate(parts), np.array([len(p) for p in parts]), quality)


def with_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """``docs`` with ``score``, from 0 (bad) to 1 (good), of each whole text.

    An empty or null text is one empty line. A column named score is replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            lines = [line_features(text.as_py()) for text in texts[start : start + 256]]
            sizes = np.array([len(x) for _, x in lines])
            weight = np.concatenate([x for _, x in lines]) + 1e-9
            good = model.good(np.concatenate([x for x, _ in lines]), sizes) * weight
            firsts = np.cumsum(sizes) - sizes
            scores[start : start + 256] = np.add.reduceat(good, firsts) / np.add.reduceat(weight, firsts)
        return pa.array(np.clip(scores, 0, 1))

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the table of labels beside it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
