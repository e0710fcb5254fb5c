"""Near-duplicate groups, line removal and repeated passages against brute force on small texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carepath.llm.components import connected_components
from carepath.llm.jaccard_join import jaccard_groups, near_duplicate_groups, signatures
from carepath.llm.line_dedup import common_line_removal, drop_common_lines
from carepath.llm.substring_dedup import drop_repeated_spans, repeated_spans
from carepath.session import Scratch
from tests.conftest import scale_dir

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string"


def shingles(text: str | None) -> set[str]:
    words = [w for w in (text or "").translate(str.maketrans(SPACE, " " * 6)).translate(LOWER).split(" ") if w]
    return {"\n".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, top = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            top[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited_texts(seed: int) -> dict[int, str | None]:
    """Made-up texts: families of copies with more and more words changed, and short ones."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A b\tc  d e", "a b c d e f", "word " * 900]
    for size in (6, 9, 30, 80, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for copy in range(12):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + size * copy // 150)):
                words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words[: size - rng.randrange(0, 1 + size // 10)]))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    texts = edited_texts(seed)
    found = jaccard_groups(spark, spark.createDataFrame(list(texts.items()), SCHEMA))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(texts)


def test_groups_of_the_table(spark):
    folder = scale_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id: tuple(r[1:]) for r in near_duplicate_groups(spark, folder).collect()} == brute_groups(texts)


def test_groups_of_repeated_rows_and_of_none(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (7, None)]
    found = jaccard_groups(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == [(3, 2, 3), (5, 2, 3), (5, 2, 3), (7, 0, 7)]
    assert jaccard_groups(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(3)
    counts = rng.integers(2, 40, 5000)
    for _ in range(300):
        size = int(rng.integers(2, 200))
        a = rng.choice(5000, size, replace=False)
        b = rng.permutation(a)[: int(np.ceil(0.75 * size))]
        extra = int((len(b) / 0.75) - size)
        b = np.union1d(b, rng.choice(5000, max(extra, 0)))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 75 * len(np.union1d(a, b)):
            first, second = (signatures(len(s), s.astype(np.int64), counts[s]) for s in (a, b))
            assert len(np.intersect1d(first, second))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    scratch = Scratch(spark, "components-test")
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}


def test_lines_of_the_table(spark):
    folder = scale_dir("sf0.01")
    texts = {r.doc_id: (r.text or "").split("\n") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}

    def key(line: str) -> str:
        return line.strip(SPACE).translate(LOWER)

    seen = Counter(k for lines in texts.values() for k in {key(line) for line in lines} if k)
    counts = {i: (len(lines), sum(seen[key(line)] >= 10 for line in lines)) for i, lines in texts.items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in common_line_removal(spark, folder).collect()} == counts


def test_common_lines_go_and_everything_else_stays(spark):
    rows = [(1, " Menu\t\nkeep\n\nend", 9), (2, "menu", 9), (2, "menu", 9), (3, None, 9), (4, "", 9), (5, "É\né", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    found = drop_common_lines(docs.withColumn("version", docs.n_lines), min_documents=3)
    assert found.columns == ["doc_id", "text", "version", "n_lines", "n_dropped"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        (1, "keep\n\nend", 9, 4, 1), (2, "", 9, 1, 1), (2, "", 9, 1, 1), (3, None, 9, 1, 0), (4, "", 9, 1, 0), (5, "É\né", 9, 2, 0)]
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_repeated_passages_are_cut_from_later_documents(spark):
    rng = random.Random(5)

    def prose(words: int) -> str:
        return " ".join("".join(rng.choice("abcdeéfghino") for _ in range(rng.randrange(2, 10))) for _ in range(words))

    passages = [prose(60) for _ in range(20)]
    rows = [(i, f"{prose(40)} {p} {prose(30)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{prose(15)}\n{p} {prose(50)}") for i, p in enumerate(passages)]
    rows += [(200 + i, prose(150)) for i in range(20)] + [(300, None), (301, ""), (302, "ha " * 500), (302, "ha " * 500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = dict(rows)
    spans = {r.doc_id: r.spans for r in repeated_spans(docs).collect()}
    assert set(spans) == {100 + i for i in range(20)}
    for doc_id, found in spans.items():
        assert [s.kept_in for s in found] == [doc_id - 100]
        cut = texts[doc_id][found[0].start : found[0].start + found[0].chars]
        assert cut in texts[doc_id - 100]
    kept = {r.doc_id: r.text for r in drop_repeated_spans(docs).collect()}
    assert all(kept[i] == text for i, text in rows if i not in spans)
    assert all(len(kept[i]) == len(texts[i]) - s[0].chars for i, s in spans.items())


def test_passages_of_51_words_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(4000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    rows = []
    for i in range(300):
        shared = prose(51)
        rows += [(2 * i, f"{prose(rng.randint(0, 80))} {shared} {prose(40)}"), (2 * i + 1, f"{prose(rng.randint(0, 80))} {shared}")]
    # A repeated unit of any length is a passage too.
    units = ["x", "ab ", "the ", "one two three four five six seven eight nine ten "]
    rows += [(1000 + 2 * i + k, f"{prose(30)} {unit * (500 // len(unit))} {prose(20 + k)}") for i, unit in enumerate(units) for k in (0, 1)]
    found = {r.doc_id: r.spans for r in repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {2 * i + 1 for i in range(300)} | {1001, 1003, 1005, 1007}
    assert all(span.kept_in == doc_id - 1 for doc_id, spans in found.items() for span in spans)
