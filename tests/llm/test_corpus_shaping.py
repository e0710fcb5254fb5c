"""Mixing, sharding, fingerprints, pieces and quality on small tables and the test tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carepath.llm import fingerprints, mixing, pieces, quality, sharding
from carepath.llm.shingles import mix
from tests.conftest import scale_dir

DOCS = "doc_id long, text string, source string"


def table(spark, name: str, folder: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def filled_targets(sizes: dict[str, int]) -> dict[str, float]:
    """Shares by weight, handed on round by round from sources that are full."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in sizes if s not in targets and level * weights[s] > 2 * sizes[s]]
        if not full:
            return {s: targets.get(s, level * weights[s]) for s in sizes}
        for s in full:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]


def test_mixture_meets_its_targets(spark):
    folder = scale_dir("sf0.01")
    source = {r.doc_id: r.source for r in table(spark, "documents", folder)}
    rows = mixing.source_mixture(spark, folder).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r["size"]
    targets = filled_targets(sizes)
    largest = max(r["size"] for r in rows)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(abs(taken[s] - t) <= largest / 2 for s, t in targets.items())
    assert sorted(rows) == sorted(mixing.source_mixture(spark, folder).collect())


def test_mixture_of_odd_rows(spark):
    rows = [(i, "w " * (i % 7), "a" if i % 3 else None) for i in range(300)] + [(5, "w " * 5, "a")] * 2 + [(900, None, "b"), (901, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mixed(spark, docs.selectExpr("*", "doc_id as shard", "source as stratum", "0 as version"), shards=4)
    assert mixed.columns == ["doc_id", "text", "source", "stratum", "version", "shard", "place"]
    shards = defaultdict(int)
    for r in mixed.collect():
        shards[r.shard] += len(r.text.split())
    assert set(shards) == set(range(4)) and max(shards.values()) < 1.3 * min(shards.values())
    assert mixing.mixed(spark, docs.limit(0)).count() == 0


def test_shards_are_even_and_match_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 15}") for i in range(3000)] + [(9000, None)] + [(7, "hot")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string").selectExpr("*", "doc_id as slot", "source as place", "1 as rank")
    dealt = sharding.interleaved_shards(docs, shards=7)
    assert dealt.columns == ["doc_id", "source", "place", "rank", "shard", "slot"]
    slots, hot = defaultdict(list), Counter()
    for r in dealt.collect():
        slots[r.shard].append(r.slot)
        hot[r.shard] += r.source == "hot"
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Each of the other six sources may shift a cut by one row.
    assert max(hot.values()) - min(hot.values()) <= 6
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0


def test_fingerprints_estimate_overlap(spark):
    folder = scale_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in table(spark, "documents", folder)}
    order, errors = sorted(texts), []

    def shingles(text: str) -> set:
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    for r in fingerprints.fingerprint_edits(spark, folder).collect():
        text, following = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        errors.append(r.near_edited - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_equal_texts_have_equal_fingerprints(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (4, "A  b\n"), (5, "x " * 3000)], "doc_id long, text string")
    found = [r.f for r in rows.select("doc_id", fingerprints.packed(fingerprints.fingerprint_bins(rows.text)).alias("f")).orderBy("doc_id").collect()]
    assert found[0] == found[1] and found[2] == found[3] and len({*found}) == 3
    assert all(len(f) == 2 * fingerprints.BINS for f in found)


def encoded(encoder: pieces.Encoder, texts: list[str], keys: list[int]) -> list[list[int]]:
    ids, ends = encoder.encode_all(texts, np.array(keys, np.uint64))
    return [part.tolist() for part in np.split(ids, ends[:-1])]


ODD_TEXTS = ["Hello  world\n\tthe tokens", " \n  x", "ab" * 400, "", "<s> <0x0A>", "日本 🙂 é", "   ", "a▁b ▁\n", "\n\n", "internationalisation " * 3]


def test_pieces_without_dropout_are_the_models_own():
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces.model_file())
    texts = [text for text in ODD_TEXTS if "▁" not in text]
    assert encoded(pieces.Encoder(pieces.Vocabulary.load(pieces.model_file())), texts, [0] * len(texts)) == model.encode(texts)


def test_pieces_equal_those_of_single_words(spark):
    vocabulary = pieces.Vocabulary.load(pieces.model_file())
    texts = [*ODD_TEXTS, *[r.text or "" for r in table(spark, "documents", scale_dir("odd"))[:80]]]
    found = encoded(pieces.Encoder(vocabulary, 0.3), texts, list(range(len(texts))))
    for key, (text, ids) in enumerate(zip(texts, found, strict=True)):
        expected = []
        for number, word in enumerate(re.findall(r"\n| *[^ \n]+| +", f" {text}") if text else []):
            seed = int(mix(np.array([number + key], np.uint64))[0])
            for symbol in pieces.merged(pieces.word_symbols(word), vocabulary.ranks, seed, int(0.3 * 2**64)):
                if symbol in vocabulary.ids:
                    expected.append(vocabulary.ids[symbol])
                elif symbol is not None:
                    spelled = pieces.BLANK if symbol == "\n" != word else symbol
                    expected += [vocabulary.single_bytes[b] for b in spelled.encode()]
        assert ids == expected


def test_dropout_varies_pieces_and_decodes_exactly(spark):
    path = pieces.model_file()
    texts = ["the international conference " * 30, None, "", "a▁b ▁\n", "日本 🙂", "x" * 5000, " lead and trail "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as pieces")
    cuts = []
    for seed, dropout in ((0, 0.0), (1, 0.2), (1, 0.2), (2, 0.2)):
        rows = pieces.decoded(spark, pieces.with_pieces(spark, docs, path, seed, dropout), path).orderBy("doc_id").collect()
        assert [r.decoded for r in rows] == texts
        cuts.append([r.pieces for r in rows])
    assert cuts[1] == cuts[2] and cuts[0][0] != cuts[1][0] != cuts[3][0]


def test_every_occurrence_draws_its_own_skips():
    vocabulary = pieces.Vocabulary.load(pieces.model_file())
    encoder, texts = pieces.Encoder(vocabulary, 0.1), vocabulary.texts()
    n = 20_000
    [plain], [varied] = encoded(pieces.Encoder(vocabulary), ["of " * n], [0]), encoded(encoder, ["of " * n], [7])
    assert len(plain) == n + 1
    # " of" grows from " o" by two merges, or from "of" by two more when " o" was skipped.
    words, begun = Counter(), []
    for i in varied:
        if texts[i].startswith(b" ") and begun:
            words[tuple(begun)] += 1
            begun = []
        begun.append(texts[i])
    assert sum(words.values()) == n and words[(b" of",)] / n == pytest.approx(0.81 + 0.1 * 0.81, abs=0.01)


def test_copies_of_a_document_are_cut_apart(spark):
    path = pieces.model_file()
    docs = spark.createDataFrame([(1, "the international conference " * 30, place) for place in (5, 6, 6)], "doc_id long, text string, place long")
    first, second, third = (r.pieces for r in pieces.with_pieces(spark, docs, path, draw="place").orderBy("place").collect())
    assert first != second and second == third


def test_quality_is_learned_for_held_out_documents(spark):
    folder = scale_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in table(spark, "labels", folder)}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r.doc_id in labels and r.held_out]
    assert len(rows) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_training_lines_come_from_the_whole_text():
    assert quality.training_lines(500, 3).tolist() == list(range(500))
    for lines in (501, 777, 100_000):
        found = quality.training_lines(lines, 2**64 - 1)
        assert len(set(found.tolist())) == 500 and found.max() < lines
        assert set(found * 25 // lines) == set(range(25)) and (np.diff(found) == 1).sum() >= 475
    assert quality.training_lines(9000, 1).tolist() != quality.training_lines(9000, 2).tolist()


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    model = quality.LineField(weights=rng.normal(size=3 * quality.FEATURES + 1), moves=rng.normal(size=(2, 2)))
    sizes = np.array([1, 4, 2])
    features = rng.normal(size=(7, quality.FEATURES))
    inputs, at, expected = model._inputs(features, sizes), 0, []
    for size in sizes:
        scores = inputs[at : at + size] @ model.weights
        total = np.zeros(size)
        weight = 0.0
        for code in range(2**size):
            labels = [code >> k & 1 for k in range(size)]
            w = np.exp(np.dot(scores, labels) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            total, weight = total + w * np.array(labels), weight + w
        expected.extend(total / weight)
        at += size
    assert model.good(features, sizes) == pytest.approx(np.array(expected))


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (2, "", 3), (3, "é " * 9000, 3)], "doc_id long, text string, score int")
    blank = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.with_quality(docs, blank).collect()] == pytest.approx([0.5] * 4)
    assert quality.with_quality(docs.limit(0), blank).count() == 0
