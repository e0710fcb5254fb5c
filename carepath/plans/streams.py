"""Streaming jobs over one folder of clinical tables.

Each job streams its table from ``<data_dir>/<table>.parquet`` (a file or a folder that keeps
receiving files), runs to the end of what is there, and returns the current result. Outputs and
checkpoints live in the shared work folder under a path fixed by the job and the data folder, so
calling a job again resumes from its checkpoint: files already read are not read again and
nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.schemas import EVENT_DOMAINS
from carepath.session import work_path
from carepath.sources.tables import ClinicalTables
from carepath.streaming import streams


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _file_schema(spark: SparkSession, path: str):
    # Only the footer is read: the stream is bound to the stored types, then conformed.
    return spark.read.parquet(path).schema


def stream_event_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the five event tables into typed tables and a quarantine; report the counts per table."""
    out_dir = out_dir or work_path(spark, "stream_event_ingest", data_dir, "tables")
    checkpoint_dir = checkpoint_dir or work_path(spark, "stream_event_ingest", data_dir, "checkpoints")
    person = ClinicalTables(spark, data_dir).raw("person")
    running = []
    for d in EVENT_DOMAINS:
        src = _source(data_dir, d.table)
        running += streams.start_event_ingest(spark, d, src, _file_schema(spark, src), person, out_dir, checkpoint_dir)
    for q in running:
        streams.run(q)
    return streams.ingest_report(spark, [d.table for d in EVENT_DOMAINS], out_dir)


def stream_window_visit_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Stream visits into the person-window visit summary (windows counted from 2009-01-01)."""
    out_dir = out_dir or work_path(spark, "stream_window_visit_summary", data_dir, "summary")
    checkpoint = checkpoint or work_path(spark, "stream_window_visit_summary", data_dir, "checkpoint")
    t = ClinicalTables(spark, data_dir)
    src = _source(data_dir, "visit_occurrence")
    q = streams.start_window_visit_summary(spark, src, _file_schema(spark, src), t.raw("person"), t.raw("concept"),
                                           t.raw("death"), out_dir, checkpoint)
    streams.run(q)
    return streams.current_window_visit_summary(spark, out_dir)


def stream_deaths_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream death records into distinct decedents per month of death."""
    out_dir = out_dir or work_path(spark, "stream_deaths_by_month", data_dir, "counts")
    checkpoint = checkpoint or work_path(spark, "stream_deaths_by_month", data_dir, "checkpoint")
    src = _source(data_dir, "death")
    streams.run(streams.start_deaths_by_month(spark, src, _file_schema(spark, src), out_dir, checkpoint))
    return streams.current_deaths_by_month(spark, out_dir)
