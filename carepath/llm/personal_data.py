"""Detection of personal data in texts: mail and network addresses, payment cards and phone numbers.

Strict patterns find what is written by the book. A linear-chain conditional random field finds
more, such as phone numbers without a country code. It labels the words that hold a digit or an @,
each by its shape and the words beside it, and is decoded by the Viterbi method in batches of numpy
arrays. The field learns from a small table of labelled lines in a file beside this module.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
EXAMPLES = Path(__file__).with_name("private_examples.txt")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats keep every search linear in the length of the text.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ADDRESS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: A word that holds a digit or an @. Only such words can be personal data here.
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")

Span = tuple[int, int, int]


def passes_checksum(digits: str) -> bool:
    """The Luhn check of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def by_pattern(text: str) -> list[Span]:
    """(start, kind, end) of everything that the patterns find and the checks of its kind allow, in order."""
    found = _emails(text)
    for m in _ADDRESS.finditer(text):
        if m[1] and all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _DIGITS.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_checksum(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


#: Features are hashed into this many weights for each label.
WIDTH = 1 << 12
_LETTER, _DIGIT, _RUN = re.compile(r"[^\W\d_]+"), re.compile(r"[0-9]"), re.compile(r"9+")
_NAME = re.compile(r"[9._%+-]*a[a9._%+-]*")


def _shape(word: str) -> str:
    return _DIGIT.sub("9", _LETTER.sub("a", word[:40]))


def _features(word: str, before: str, after: str) -> list[int]:
    """The places of a word's weights: its shape, digits and checks, and what stands beside it."""
    shape, digits = _shape(word), _NOT_DIGIT.sub("", word[:40])
    rough = _RUN.sub("9", shape)
    # Names of people, hosts and codes look alike once letters and digits are no longer told apart.
    outline, beside = _NAME.sub("w", rough), [_NAME.sub("w", _RUN.sub("9", _shape(w))) for w in (before, after)]
    parts = word.partition(":")[0].split(".")
    address = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    known = [
        "any", f"outline {outline}", f"shape {shape if outline == rough else outline}", f"digits {len(digits)} {outline}",
        f"card {14 <= len(digits) <= 19 and 'a' not in shape and passes_checksum(digits)}", f"address {address}",
        f"before {beside[0]}", f"between {beside[0]} {_shape(after)} {outline}", f"after {beside[1]} {outline}", f"word {before.lower()[:40]}"]
    return [crc32(name.encode()) % WIDTH for name in known]


@dataclass
class Words:
    """The words of one or more texts that may be personal data, in runs of neighbours."""

    places: list[tuple[int, int]]
    features: list[list[int]]
    runs: list[int]

    @classmethod
    def of(cls, text: str) -> Words:
        found = cls([], [], [])
        last = -9
        for m in _WORD.finditer(text):
            inner = m[0].lstrip("\"'<[{*#$%&!,;:=").rstrip("\"'>]}*#$%&!?,;:.=")
            start = m.start() + m[0].find(inner)
            before, after = text[max(0, m.start() - 40) : m.start()].split()[-1:], text[m.end() : m.end() + 40].split()[:1]
            found.places.append((start, start + len(inner)))
            found.features.append(_features(inner, "".join(before).strip("\"'.,:;"), "".join(after).strip("\"'!?.,:;*#$%&")))
            if m.start() - last == 1:
                found.runs[-1] += 1
            else:
                found.runs.append(1)
            last = m.end()
        return found


class WordField:
    """The fitted field: a weight for each feature and label, and for each pair of labels in a row."""

    def __init__(self) -> None:
        self.weights = np.zeros((WIDTH, len(KINDS) + 1))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    @staticmethod
    def _steps(runs: np.ndarray) -> list[np.ndarray]:
        """The second words of all runs, then the third ones, and so on."""
        order = np.argsort(-runs, kind="stable")
        starts, sizes = (np.cumsum(runs) - runs)[order], runs[order]
        return [starts[: np.searchsorted(-sizes, -t, "left")] + t for t in range(1, sizes[0])]

    def decode(self, features: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """The likeliest labels of all words (0: none, else a kind from 1), all runs stepping together."""
        best = self.weights[features].sum(axis=1)
        came = np.zeros(best.shape, np.int8)
        steps = self._steps(runs)
        for at in steps:
            ways = best[at - 1][:, :, None] + self.moves
            came[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        labels = best.argmax(axis=1)
        for at in reversed(steps):
            labels[at - 1] = came[at, labels[at]]
        return labels

    @classmethod
    def fit(cls, features: np.ndarray, runs: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.5, decay: float = 2e-3) -> WordField:
        """Maximise the labels' likelihood by gradient steps, with shrinkage of all weights."""
        found, steps, n = cls(), cls._steps(runs), len(features)
        truth = np.eye(len(KINDS) + 1)[labels]
        inner = np.concatenate([np.zeros(0, int), *steps])
        for _ in range(rounds):
            scores = found.weights[features].sum(axis=1)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for at in steps:
                forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + found.moves, axis=1)
            for at in reversed(steps):
                backward[at - 1] = np.logaddexp.reduce(found.moves + (scores + backward)[at][:, None, :], axis=2)
            total = np.logaddexp.reduce(forward + backward, axis=1)[:, None]
            missed = truth - np.exp(forward + backward - total)
            pairs = np.exp(forward[inner - 1][:, :, None] + found.moves + (scores + backward)[inner][:, None, :] - total[inner][:, :, None])
            found.moves += rate * ((truth[inner - 1][:, :, None] * truth[inner][:, None, :] - pairs).sum(axis=0) / n**0.5 - decay * found.moves)
            slope = np.zeros_like(found.weights)
            np.add.at(slope, features, missed[:, None, :])
            found.weights += rate * (slope / n**0.5 - decay * found.weights)
        return found


_MARK = re.compile(r"\[(\w+) ([^]]+)\]")


def labelled_lines(path: str | Path = EXAMPLES) -> list[tuple[str, list[Span]]]:
    """The lines of a labelled table with the spans marked in them. Lines that start with # are left out."""
    found = []
    for line in Path(path).read_text("utf-8").splitlines():
        if line.startswith("#"):
            continue
        text, spans, done = "", [], 0
        for m in _MARK.finditer(line):
            text += line[done : m.start()]
            spans.append((len(text), KINDS.index(m[1]), len(text) + len(m[2])))
            text, done = text + m[2], m.end()
        found.append((text + line[done:], spans))
    return found


def fit_field(lines: list[tuple[str, list[Span]]]) -> WordField:
    """The field learned from texts with all their personal data as (start, kind, end)."""
    features, runs, labels = [], [], []
    for text, spans in lines:
        words = Words.of(text)
        features += words.features
        runs += words.runs
        labels += [next((kind + 1 for a, kind, b in spans if a < end and start < b), 0) for start, end in words.places]
    return WordField.fit(np.array(features), np.array(runs), np.array(labels))


def by_field(texts: list[str], field: WordField) -> list[list[Span]]:
    """(start, kind, end) of the runs of words with one label in each text."""
    words = [Words.of(text) for text in texts]
    features = [f for w in words for f in w.features]
    if not features:
        return [[] for _ in texts]
    labels = iter(field.decode(np.array(features), np.array([r for w in words for r in w.runs])).tolist())
    found = []
    for w in words:
        spans, places = [], iter(w.places)
        for size in w.runs:
            last = 0
            for _ in range(size):
                (start, end), label = next(places), next(labels)
                if label and label == last:
                    spans[-1] = (spans[-1][0], label - 1, end)
                elif label:
                    spans.append((start, label - 1, end))
                last = label
        found.append(spans)
    return found


#: Characters of text whose words are decoded together.
BATCH_CHARS = 1 << 20
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))


def with_personal_data(docs: DataFrame, field: WordField | None = None) -> DataFrame:
    """``docs`` with ``private``: an array of (kind, start, end, by_pattern) for each whole text.

    Places are in code points from 0, the end is exclusive. What the patterns find always stays; the
    field's spans are added where they touch none of these. Null and empty texts have no spans. A
    column named private is replaced. Without a ``field``, one is learned from the labelled lines.
    """
    field = field or fit_field(labelled_lines())

    def find(texts: pa.Array) -> pa.Array:
        found, waiting, chars = [], [], 0

        def flush() -> None:
            for text, more in zip(waiting, by_field(waiting, field), strict=True):
                base = by_pattern(text)
                edges = np.array([(a, b) for a, _, b in base]).reshape(-1, 2)
                new = [s for s in more if not ((edges[:, 0] < s[2]) & (s[0] < edges[:, 1])).any()]
                spans = sorted([(*s, True) for s in base] + [(*s, False) for s in new])
                found.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in spans])
            waiting.clear()

        for text in texts:
            waiting.append(text.as_py() or "")
            chars += len(waiting[-1])
            if chars > BATCH_CHARS:
                flush()
                chars = 0
        flush()
        return pa.array(found, _SPANS)

    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("by_pattern", "boolean")
    return docs.withColumn("private", F.arrow_udf(find, T.ArrayType(span))("text"))


def masked(docs: DataFrame, field: WordField | None = None) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in <email>."""

    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            parts, done = [], 0
            for span in found or []:
                # Spans of two kinds may overlap; together they are masked once.
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"<{span['kind']}>"]
                done = max(done, span["end"])
            kept.append("".join([*parts, text[done:]]) if found else text)
        return pa.array(kept, pa.string())

    found = with_personal_data(docs.select(F.struct(*docs.columns).alias("row"), "text"), field)
    text = F.arrow_udf(mask, "string")("text", "private")
    return found.select("row", text.alias("masked")).select(*[F.col("masked").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts and digest of what the patterns find, and all spans with those of the field."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    named = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    found = with_personal_data(docs).selectExpr("doc_id", "private", "filter(private, s -> s.by_pattern) AS base")
    counts = [f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}" for kind in KINDS]
    return found.selectExpr("doc_id", *counts, f"sha2({named.format('base')}, 256) AS base_sha256", f"{named.format('private')} AS spans")
