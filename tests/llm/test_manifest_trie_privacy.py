"""Merkle manifests, the prefix trie and personal data, against plain versions over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from carepath.llm import merkle, personal_data
from carepath.llm.prefix_trie import prefix_trie
from tests.conftest import scale_dir


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and the siblings of each, from its level up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), fanout)
        for start in starts:
            run = nodes[start : start + fanout]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    proofs[leaf].append("".join(run[:k] + run[k + 1 :]))
        nodes, below = [digest(*nodes[s : s + fanout]) for s in starts], [sum(below[s : s + fanout], []) for s in starts]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_plain_tree(spark, fanout):
    # The column names clash with those that the operator uses inside.
    rows = [(i, "ab"[i % 2] if i % 5 else None, f"text {i % 30}" if i % 11 else None, i) for i in range(75)] + [(None, "c", "", None), (4, "a", "text 4", 4)]
    table = spark.createDataFrame(rows, "place long, tree string, node string, size long")
    found = merkle.manifest(spark, table, ["place", "node"], "tree", "place", fanout, keep=["size"])
    found = found.select("*", merkle.proof_text("siblings").alias("proof"), merkle.folded_root("leaf", "siblings").alias("folded")).collect()

    def leaf(row: tuple) -> str:
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] or "", r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[1] or ""].append(row)
    trees = {g: climbed([leaf(r) for r in members], fanout) for g, members in groups.items()}
    root, above = climbed([top for top, _ in trees.values()], fanout)
    expected = [
        (row[0], row[3], leaf(row), trees[g][0], root, "".join(proof + beside))
        for (g, members), beside in zip(groups.items(), above) for row, proof in zip(members, trees[g][1])]
    assert sorted(((r.place, r["size"], r.leaf, r.subroot, r.root, r.proof) for r in found), key=str) == sorted(expected, key=str)
    assert {r.folded for r in found} == {root}


def test_manifest_finds_changes_and_takes_tables_of_any_size(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z")], "id long, part string, text string")
    changed = merkle.manifest(spark, table, ["id", "text"], "part", "id").withColumn("other", merkle.leaf_digest("id", merkle.F.lit("changed")))
    assert all(r.folded != r.root for r in changed.select("root", merkle.folded_root("other", "siblings").alias("folded")).collect())
    [lone] = merkle.manifest(spark, table.filter("id = 3"), ["id", "text"], "part", "id").collect()
    assert lone.leaf == lone.subroot == lone.root and lone.siblings == []
    assert merkle.manifest(spark, table.filter("id > 3"), ["id", "text"], "part", "id").collect() == []


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        children[node[:-1] if node else None] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += node not in children
    return [
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children.get(n, 0), leaves[n], saved[n],
         digest(",".join(str(c) for c in m if len(conversations[c]) == len(n)))) for n, m in members.items()]


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(3)
    # Made-up turns. Some conversations are much longer than one row of columns, and many are copies.
    kinds = [[(rng.choice(["user", "bot"]), rng.choice(["a", "é", ""])) for _ in range(n)] for n in (1, 3, 8, 9, 16, 40)]
    said = {c: kinds[c % 6][: rng.choice([2, 8, 40])] + [("user", str(rng.randint(0, 2)))] * (c % 3) for c in range(300)} | {1000: [], 1001: []}
    rows = [(c, turn, role or None, text or None, "x") for c, turns in said.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    found = prefix_trie(spark, turns, spark.createDataFrame([(c,) for c in said], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(said), key=str)


def test_trie_of_many_equal_conversations_and_of_none(spark):
    turns = spark.range(5000).selectExpr("id AS conv_id", "explode(sequence(1, 10)) AS turn", "'user' AS role", "string(turn) AS text")
    found = prefix_trie(spark, turns).orderBy("depth").collect()
    assert [(r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in found] == [(d, 0, 5000, 1) for d in range(11)]
    assert found[-1].ends_sha256 == digest(",".join(map(str, range(5000)))) and found[0].saved_tokens == 4999 * 11
    assert prefix_trie(spark, turns.filter("conv_id < 0")).collect() == []


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d.isdigit()]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            fits = [True, kind == 1 and max(map(int, m[0].split("."))) <= 255, 14 <= len(digits) <= 19 and luhn % 10 == 0, 10 <= len(digits) <= 15]
            if fits[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_equal_plain_searches(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("a.@-+1 2(5)9_é0\n") for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    texts += [r.text or "" for r in spark.read.parquet(scale_dir("odd") + "/documents.parquet").select("text").collect()]
    assert all(personal_data.by_pattern(text) == plain_spans(text) for text in texts)


def test_field_labels_lines_it_has_not_seen():
    lines = personal_data.labelled_lines()
    right = 0
    for fold in range(5):
        field = personal_data.fit_field([line for i, line in enumerate(lines) if i % 5 != fold])
        held = [line for i, line in enumerate(lines) if i % 5 == fold]
        right += sum(sorted(spans) == found for (_, spans), found in zip(held, personal_data.by_field([t for t, _ in held], field)))
    assert right >= 0.85 * len(lines)


def test_personal_data_of_odd_texts(spark):
    # Invented contact data.
    texts = ["mail a@b.co or (212) 555-0187", None, "", "9" * 200_000, "@" * 50_000, "a" * 300_000 + " b@c.de", "+" * 50_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, private string")
    found = [[(s.kind, s.start, s.end, s.by_pattern) for s in r.private] for r in personal_data.with_personal_data(docs).orderBy("doc_id").collect()]
    assert found == [[("email", 5, 11, True), ("phone", 15, 29, False)], [], [], [], [], [("email", 300_001, 300_007, True)], []]
    masked = personal_data.masked(docs).orderBy("doc_id").collect()
    assert masked[0] == (0, "mail <email> or <phone>", "kept") and masked[1].text is None
    assert personal_data.with_personal_data(docs.limit(0)).collect() == []
