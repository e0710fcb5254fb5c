"""Streaming jobs against their batch twins and brute-force counts.

Each table is cut into several files that land in a fresh folder in shuffled order, with exact
repeats of earlier rows in later files. The stream runs once on the first files, stops, and runs
again after the rest have landed; the final result must equal the batch result over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carepath.operators import framings
from carepath.operators.reports import deaths_by_part
from carepath.schemas import EVENT_DOMAINS
from carepath.sources.tables import ClinicalTables
from carepath.streaming import streams
from tests.conftest import duck, normalize_rows, scale_dir, spark_rows

SCALES = ["sf0.01", "odd"]


def landed_files(table: pa.Table, folder: str, parts: int = 4, seed: int = 7) -> list[tuple[str, pa.Table]]:
    """The files to land, in arrival order: shuffled slices, later ones carrying repeats of earlier rows."""
    import numpy as np

    rng = np.random.default_rng(seed)
    shuffled = table.take(pa.array(rng.permutation(table.num_rows)))
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    out = []
    for i in range(parts):
        piece = shuffled.slice(bounds[i], bounds[i + 1] - bounds[i])
        if bounds[i] > 0:
            repeats = shuffled.take(pa.array(rng.integers(0, bounds[i], size=max(1, int(bounds[i]) // 10))))
            piece = pa.concat_tables([piece, repeats])
        out.append((os.path.join(folder, f"part-{i:03d}.parquet"), piece))
    return out


def run_in_two_sittings(files, start):
    """Land half the files, run the stream to the end, stop; land the rest and run again."""
    half = len(files) // 2
    for path, piece in files[:half]:
        pq.write_table(piece, path)
    streams.run(start())
    for path, piece in files[half:]:
        pq.write_table(piece, path)
    streams.run(start())


@pytest.mark.parametrize("scale", SCALES)
def test_deaths_by_month_stream_equals_batch(spark, scale):
    folder = scale_dir(scale)
    table = pq.read_table(os.path.join(folder, "death.parquet"))
    work = tempfile.mkdtemp(prefix="stream-deaths-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = landed_files(table, landing)
    schema = spark.read.parquet(os.path.join(folder, "death.parquet")).schema
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_in_two_sittings(files, lambda: streams.start_deaths_by_month(spark, landing, schema, out, ckpt, files_per_batch=1))
    got = streams.current_deaths_by_month(spark, out)
    expected = deaths_by_part(ClinicalTables(spark, folder).raw("death"), "month")
    assert normalize_rows(spark_rows(got)) == normalize_rows(spark_rows(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_window_visit_summary_stream_equals_batch(spark, scale):
    folder = scale_dir(scale)
    table = pq.read_table(os.path.join(folder, "visit_occurrence.parquet"))
    work = tempfile.mkdtemp(prefix="stream-visits-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = landed_files(table, landing, parts=5)
    t = ClinicalTables(spark, folder)
    schema = t.raw("visit_occurrence").schema
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_in_two_sittings(files, lambda: streams.start_window_visit_summary(
        spark, landing, schema, t.raw("person"), t.raw("concept"), t.raw("death"), out, ckpt, files_per_batch=2))
    got = streams.current_window_visit_summary(spark, out)
    visits = framings.feature_visits(t.raw("visit_occurrence"), t.raw("concept"))
    expected = framings.tumbling_visit_summary(visits, t.raw("person"), t.raw("concept"), t.raw("death"),
                                               streams.STREAM_ORIGIN)
    assert got.columns == expected.columns
    assert normalize_rows(spark_rows(got)) == normalize_rows(spark_rows(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_event_ingest_counts_match_brute_force(spark, scale):
    folder = scale_dir(scale)
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    person = ClinicalTables(spark, folder).raw("person")
    con = duck(folder)
    expected = []
    for i, d in enumerate(EVENT_DOMAINS):
        table = pq.read_table(os.path.join(folder, f"{d.table}.parquet"))
        landing = os.path.join(work, "landing", d.table)
        os.makedirs(landing)
        files = landed_files(table, landing, parts=3, seed=i)
        schema = spark.read.parquet(os.path.join(folder, f"{d.table}.parquet")).schema

        def start(d=d, landing=landing, schema=schema):
            qs = streams.start_event_ingest(spark, d, landing, schema, person, out, ckpt, files_per_batch=1)
            return _All(qs)

        run_in_two_sittings(files, start)
        arrived = pa.concat_tables([piece for _, piece in files])
        con.register("arrived", arrived)
        read, distinct, held = con.sql(
            f"""SELECT (SELECT count(*) FROM arrived),
                       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrived)),
                       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrived) a
                         WHERE a.{d.date} IS NULL OR a.person_id NOT IN (SELECT person_id FROM person))""").fetchall()[0]
        con.unregister("arrived")
        expected.append((d.table, read, read - distinct, held, distinct - held))
    got = streams.ingest_report(spark, [d.table for d in EVENT_DOMAINS], out)
    assert sorted(spark_rows(got)) == sorted(expected)
    written = spark.read.parquet(os.path.join(out, EVENT_DOMAINS[0].table, "outcome=written"))
    assert written.where(f"{EVENT_DOMAINS[0].date} IS NULL").count() == 0


class _All:
    """Several queries awaited as one."""

    def __init__(self, queries):
        self.queries = queries

    def awaitTermination(self, timeout=None):
        for q in self.queries:
            q.awaitTermination(timeout)

    def exception(self):
        for q in self.queries:
            if q.exception() is not None:
                return q.exception()
        return None
