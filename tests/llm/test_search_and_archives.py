"""Vector search and web archives against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

import numpy as np
import pytest

from carepath.llm import vector_search, warc
from carepath.session import Scratch
from tests.conftest import scale_dir


def brute_neighbours(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for q in queries:
        scored = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


def test_neighbours_of_the_table(spark):
    folder = scale_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in rows}
    expected = brute_neighbours(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert {tuple(r) for r in vector_search.embedding_neighbours(spark, folder).collect()} == expected


def test_neighbours_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 300)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6) + 20 * (i % 4) for i in range(900)} | {i: np.full(6, 50) for i in range(900, 1200)}
    vectors |= {2000: np.array([1, 2]), 2001: np.array([3, 4])}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(3000, None), (3001, []), (3002, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest_by_product(table, table.filter("vec_id % 40 = 0 or vec_id >= 2000"), k=4)
    assert {tuple(r) for r in found.collect()} == brute_neighbours(vectors, [i for i in vectors if i % 40 == 0 or i >= 2000], 4)
    assert vector_search.nearest_by_product(table.limit(0), table.limit(0)).count() == 0


def test_search_broadcasts_no_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 10)
    monkeypatch.setattr(vector_search, "FEWEST_NUMBERS", 40, raising=False)
    vectors = {i: np.array([i % 7, i % 11]) for i in range(200)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<long>")
    found = vector_search.nearest_by_product(table, table.filter("vec_id % 50 = 0"), k=3)
    assert {tuple(r) for r in found.collect()} == brute_neighbours(vectors, [0, 50, 100, 150], 3)
    # One copy of the queries for each block of candidates is too much for one process.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def records(rows: list[tuple[int, str | None]], min_bytes: int = 0) -> dict[int, tuple]:
    groups = defaultdict(list)
    for page_id, html in rows:
        groups[html or ""].append(page_id)
    found = {}
    for page_id, html in rows:
        data, last = (html or "").encode(), max(groups[html or ""])
        revisit = page_id != last and len(data) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found[page_id] = (len(data), digest, "revisit" if revisit else "response", last if revisit else None)
    return found


def test_archived_pages_of_the_table(spark):
    folder = scale_dir("sf0.001")
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    assert {r[0]: tuple(r[1:]) for r in warc.archived_pages(spark, folder).collect()} == records(rows)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_record_openings_inside_payloads_are_no_records(spark, compression):
    # Made up for the test: payloads that hold whole records of their own.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, None), (2, ""), (3, inner), (4, "x" + inner * 3 + "WARC/1.0\r\n"), (5, "é\r\n\r\nb\r\n\r\n"), (6, "WARC/1.0\r\n"), (7, inner)]
    pages = spark.createDataFrame([(i, "http://a/\r\nb", h, 0) for i, h in rows], "page_id long, url string, html string, digest int")
    scratch = Scratch(spark, "archive-test")
    path = scratch.path()
    warc.write_archives(pages.coalesce(1), path, min_bytes=1, compression=compression)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "211")
    try:
        found = {r[0]: tuple(r[1:]) for r in warc.read_archives(spark, path, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found == records(rows, min_bytes=1)


def test_no_pages_make_no_records(spark):
    scratch = Scratch(spark, "archive-test")
    path = scratch.path()
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path, scratch).count() == 0
