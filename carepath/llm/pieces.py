"""SentencePiece encoding of texts with merge dropout, and lossless decoding.

A byte-pair SentencePiece model joins neighbouring pieces, the best-scored pair first. Merge dropout
skips some of the pairs that come up, so that a model trained on the result sees words cut in several
ways. Every occurrence of a word draws its own skips, from a hash of the seed, the document and the
place in it, never from chance: a task that runs again gives the same pieces. Every result decodes to
the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.shingles import mix, slices

DROPOUT = 0.1
#: Words up to this length are cut together, longer ones each by itself.
SHORT = 64
_NEVER = np.int32(2**31 - 1)
#: Symbols from here on are characters that are no piece.
_PLAIN = 1 << 21

#: Bytes of text that are encoded at once. The arrays for them take some hundred times as much.
ENCODE_BYTES = 1 << 19

BLANK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The id and rank of each mergeable piece (rank 0 merges first), and the ids of single bytes."""

    ids: dict[str, int]
    ranks: dict[str, int]
    single_bytes: list[int]

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = sorted(normal, key=lambda i: (-model.get_score(i), i))
        names = {i: model.id_to_piece(i) for i in normal}
        return cls({p: i for i, p in names.items()}, {names[i]: rank for rank, i in enumerate(ranked)}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def texts(self) -> list[bytes]:
        """What each id stands for, in UTF-8."""
        found = {i: piece.replace(BLANK, " ").encode() for piece, i in self.ids.items()}
        found |= {i: bytes([b]) for b, i in enumerate(self.single_bytes)}
        return [found.get(i, b"") for i in range(max(found) + 1)]


def merged(symbols: list[str], ranks: dict[str, int], key: int = 0, limit: int = 0) -> list[str | None]:
    """The symbols of one word after all merges, each at the place where it starts and None at the others.

    The agenda holds the neighbouring pairs that may merge: the best-ranked one comes first, then the
    leftmost. The k-th pair that comes up is skipped if the hash of ``key`` + k is below ``limit``.
    """
    symbols, last, met = list(symbols), len(symbols), 0
    after, before = list(range(1, last + 1)), list(range(-1, last - 1))
    agenda = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if a + b in ranks]
    heapify(agenda)
    while agenda:
        _, i, joined = heappop(agenda)
        if symbols[i] is None or (j := after[i]) >= last or symbols[i] + symbols[j] != joined:
            continue
        met += 1
        if limit and int(mix(np.array([(key + met) % 2**64], np.uint64))[0]) < limit:
            continue
        symbols[i], symbols[j], after[i] = joined, None, after[j]
        if after[j] < last:
            before[after[j]] = i
            if (pair := joined + symbols[after[j]]) in ranks:
                heappush(agenda, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := symbols[h] + joined) in ranks:
            heappush(agenda, (ranks[pair], h, pair))
    return symbols


class Encoder:
    """Encodes texts with merge dropout, each occurrence of a word with skips of its own.

    All words of one length go through their agendas together, a step of each at a time, so the work
    is done by array operations and does not depend on how often a word occurs.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.0):
        self._vocabulary = vocabulary
        self._limit = min(int(dropout * 2**64), 2**64 - 1)
        ids, ranks = vocabulary.ids, vocabulary.ranks
        self._symbol = np.arange(0x110000, dtype=np.int32) + np.int32(_PLAIN)
        self._symbol[[ord(p) for p in ids if len(p) == 1]] = [i for p, i in ids.items() if len(p) == 1]
        # A real U+2581 would read back as a blank, so it is spelled in bytes.
        self._symbol[ord(" ")], self._symbol[ord(BLANK)] = self._symbol[ord(BLANK)], _PLAIN + ord(BLANK)
        self._by_rank = np.zeros(len(ranks), np.int32)
        self._by_rank[list(ranks.values())] = [ids[p] for p in ranks]

        def known(part: str) -> int | None:
            return ids.get(part) if len(part) > 1 or part in ids else _PLAIN + ord(part)

        pairs = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                a, b = known(piece[:cut]), known(piece[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self._pairs = np.array(sorted(pairs), np.int64)
        self._entries = np.array([pairs[p] for p in self._pairs.tolist()], np.int32) * np.int32(SHORT)

    def _found(self, a: np.ndarray, b: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The agenda entries of pairs of symbols: rank and place in one number, or never."""
        wanted = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._entries[at] + place.astype(np.int32), _NEVER)

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, size: int, keys: np.ndarray) -> None:
        """Merge the words of ``size`` characters that start at ``starts``, in place. Symbols that are merged away become -1."""
        n = len(starts)
        words = symbols[starts + np.arange(size)[:, None]]
        agenda = np.stack([self._found(words[i], words[i + 1], np.full(n, i)) for i in range(size - 1)])
        after = np.repeat(np.arange(1, size + 1, dtype=np.int8)[:, None], n, axis=1)
        before = np.repeat(np.arange(-1, size - 1, dtype=np.int8)[:, None], n, axis=1)
        met, row = np.uint64(0), np.arange(n)
        while True:
            best = agenda.min(axis=0)
            left = best != _NEVER
            if not left.all():
                # Words that are done leave the arrays.
                done = ~left
                symbols[starts[done] + np.arange(size)[:, None]] = words[:, done]
                if not left.any():
                    return
                best, starts, keys, words, agenda = best[left], starts[left], keys[left], words[:, left], agenda[:, left]
                after, before, row = after[:, left], before[:, left], np.arange(len(best))
            met += np.uint64(1)
            i = best % SHORT
            agenda[i, row] = _NEVER
            at, place, rank = row, i, best // SHORT
            if self._limit:
                at = np.flatnonzero(mix(keys + met) >= np.uint64(self._limit))
                place, rank = i[at], rank[at]
            symbol = self._by_rank[rank]
            next_, far = after[place, at], after[after[place, at], at]
            words[place, at], words[next_, at], after[place, at] = symbol, -1, far
            agenda[np.minimum(next_, size - 2), at] = np.where(next_ < size - 1, _NEVER, agenda[size - 2, at])
            inner = np.flatnonzero(far < size)
            before[far[inner], at[inner]] = place[inner]
            agenda[place[inner], at[inner]] = self._found(symbol[inner], words[far[inner], at[inner]], place[inner])
            above = before[place, at]
            inner = np.flatnonzero(above >= 0)
            agenda[above[inner], at[inner]] = self._found(words[above[inner], at[inner]], symbol[inner], above[inner])

    def _spelled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of symbols, with characters outside the vocabulary byte by byte, and how many ids each has."""
        counts = np.ones(len(symbols), np.int64)
        plain = np.flatnonzero(symbols >= _PLAIN)
        if not len(plain):
            return symbols, counts
        characters, which = np.unique(symbols[plain] - _PLAIN, return_inverse=True)
        spelled = [chr(c).encode() for c in characters.tolist()]
        sizes = np.array([len(s) for s in spelled])
        codes = np.array(self._vocabulary.single_bytes, np.int32)[np.frombuffer(b"".join(spelled), np.uint8)]
        counts[plain] = sizes[which]
        ids = np.repeat(symbols, counts)
        firsts = (np.cumsum(counts) - counts)[plain]
        for k in range(4):
            some = sizes[which] > k
            ids[firsts[some] + k] = codes[(np.cumsum(sizes) - sizes)[which[some]] + k]
        return ids, counts

    def encode_all(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text ends.

        A blank is put in front of each text, as the model expects. An empty text has no ids. ``keys`` choose the skips.
        """
        joined = "".join(f" {text}" for text in texts if text)
        lengths = np.array([len(text) + 1 if text else 0 for text in texts], np.int64)
        ends = np.cumsum(lengths)
        if not joined:
            return np.zeros(0, np.int32), ends
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        symbols = self._symbol[codes]
        # No piece holds a line feed, or a blank after another character, so words never merge across these places.
        line, blank = codes == 10, codes == 32
        first = line | np.append(True, line[:-1]) | (blank & np.append(True, ~blank[:-1]))
        first[(ends - lengths)[lengths > 0]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(codes))
        text = np.searchsorted(ends, starts, "right")
        number = np.arange(len(starts)) - np.searchsorted(starts, ends - lengths)[text]
        words = mix(number.astype(np.uint64) + keys[text])
        order = np.argsort(sizes, kind="stable")
        for size, at in zip(*np.unique(sizes[order], return_index=True), strict=True):
            same = order[at : at + np.searchsorted(sizes[order[at:]], size, "right")]
            if size > SHORT:
                for i in same.tolist():
                    self._merge_alone(symbols, joined, int(starts[i]), int(size), int(words[i]))
            elif size > 1:
                for some in np.array_split(same, -(-len(same) // 8192)):
                    self._merge(symbols, starts[some], int(size), words[some])
        kept = np.flatnonzero(symbols >= 0)
        ids, counts = self._spelled(symbols[kept])
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(kept, ends)]

    def _merge_alone(self, symbols: np.ndarray, text: str, start: int, size: int, key: int) -> None:
        ids = self._vocabulary.ids
        found = merged(word_symbols(text[start : start + size]), self._vocabulary.ranks, key, self._limit)
        symbols[start : start + size] = [-1 if s is None else ids.get(s, symbols[start + i]) for i, s in enumerate(found)]


def word_symbols(word: str) -> list[str]:
    """The characters of a word as the ranks know them. A line feed, which no piece holds, stands in for a real U+2581."""
    return list(word.replace(BLANK, "\n").replace(" ", BLANK))


_KEPT: dict[tuple, Encoder] = {}


def _encoder(vocabulary: Broadcast[Vocabulary], *settings) -> Encoder:
    """The encoder of these settings. It lives as long as the Python worker, so later tasks need not build its tables."""
    if settings not in _KEPT:
        _KEPT.clear()
        _KEPT[settings] = Encoder(vocabulary.value, settings[-1])
    return _KEPT[settings]


def model_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_pieces(
    spark: SparkSession, docs: DataFrame, model_path: str, seed: int = 0, dropout: float = DROPOUT, draw: str | Column | None = None,
) -> DataFrame:
    """``docs`` (doc_id, text) with ``pieces``, the ids of each whole text.

    A null text has null pieces, an empty one none. Rows equal in doc_id, text and ``draw`` are cut
    alike, so give a ``draw`` that tells copies of a document apart. Another seed cuts them in other
    ways; without dropout the pieces are the model's own. The model is read by the driver alone. A
    column named pieces is replaced.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(model_path))

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary, model_path, dropout)
        for keys, texts in batches:
            parts = []
            for some in slices(texts, ENCODE_BYTES):
                chosen = keys[some].to_numpy(zero_copy_only=False).view(np.uint64)
                ids, ends = encoder.encode_all([text or "" for text in texts[some].to_pylist()], chosen)
                offsets = pa.array(np.append(0, ends).astype(np.int32), mask=np.append(texts[some].is_null().to_numpy(zero_copy_only=False), False))
                parts.append(pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    key = F.xxhash64(F.lit(seed), "doc_id", F.lit(0) if draw is None else draw)
    return docs.withColumn("pieces", F.arrow_udf(encode, T.ArrayType(T.IntegerType()))(key, "text"))


def decoded(spark: SparkSession, pieces: DataFrame, model_path: str) -> DataFrame:
    """``pieces`` with ``decoded``, the exact text that its column of ids was made from."""
    texts = spark.sparkContext.broadcast(Vocabulary.load(model_path).texts())

    def decode(rows: pa.Array) -> pa.Array:
        known = texts.value.__getitem__
        return pa.array([b"".join(map(known, row.values.to_numpy().tolist())).decode()[1:] if row.is_valid else None for row in rows], pa.string())

    return pieces.withColumn("decoded", F.arrow_udf(decode, "string")("pieces"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces, and whether these decode to the exact text."""
    path = model_file()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = decoded(spark, with_pieces(spark, docs, path), path)
    return rows.select(
        "doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
