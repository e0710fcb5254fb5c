"""Structured Streaming jobs: event ingest, the live window visit summary and live deaths per month.

Every job reads its table as a file stream (a landing folder that grows, or one table file),
keeps no watermark so that a row arriving arbitrarily late is still counted, and drops exact
repeats with streaming deduplication state (one key per distinct row, kept by the state store and
spread over the shuffle partitions; a RocksDB state store keeps it off the heap on a cluster).
Results go through ``foreachBatch`` into batch-id partitions (see ``carepath.streaming.sinks``),
so a restart from the checkpoint replays a batch onto itself and never doubles anything.

``run`` drives a query to the end of the data present now (``availableNow``); a long-running
deployment calls the same builders with a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from carepath.functions.columns import window_index
from carepath.operators.clinical import death_dates, named_persons, vocabulary_slice
from carepath.operators.events import exact_row_key
from carepath.operators.framings import HORIZON_DAYS, VISIT_COLUMNS, WINDOW_DAYS
from carepath.schemas import EMERGENCY, INPATIENT, OUTPATIENT, Domain
from carepath.sources.tables import conform
from carepath.streaming.sinks import BATCH, KeyedLog, has_data, write_batch

# Fixed origin of the streamed tumbling windows: a stream cannot know its earliest visit.
STREAM_ORIGIN = dt.date(2009, 1, 1)


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``: a folder that receives files, or one table file.

    A file stream watches a folder, so one file is read as the files of its folder that carry
    its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        folder, name = os.path.split(os.path.abspath(source))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(stream: DataFrame, handler, checkpoint: str, name: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# ---------------------------------------------------------------- event ingest

INGEST_REPORT = StructType([
    StructField("table_name", StringType()),
    StructField("rows_read", LongType()),
    StructField("duplicates", LongType()),
    StructField("quarantined", LongType()),
    StructField("written", LongType()),
])


def quarantine_reason(date: Column, known: Column) -> Column:
    """Why a distinct event row is held back: a missing date, an unknown person, or both (null when kept)."""
    reasons = F.array_compact(F.array(F.when(date.isNull(), F.lit("missing_date")),
                                      F.when(~known, F.lit("unknown_person"))))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ",")).cast("string")


def start_event_ingest(spark: SparkSession, domain: Domain, source: str, file_schema: StructType, person: DataFrame,
                       out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Two queries over one event table stream.

    * reads: the number of rows of every micro-batch (the rows read, repeats included);
    * rows: distinct rows in the table's declared schema, split into ``outcome=written`` (the typed
      domain table) and ``outcome=quarantined`` (with ``reason``), under ``<out_dir>/<table>``.
    """
    table = domain.table
    raw = file_stream(spark, source, file_schema, files_per_batch)

    def count_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.agg(F.count(F.lit(1)).alias("rows")), f"{out_dir}/_reads/{table}", batch_id)

    # The person side is the static half of a stream-static join; person ids are unique.
    people = person.select(F.col("person_id").cast("long").alias("person_id"), F.lit(True).alias("_known")).dropDuplicates(
        ["person_id"])
    distinct = raw.withColumn("_row", exact_row_key(raw)).dropDuplicates(["_row"]).drop("_row")
    typed = conform(distinct, table).join(people, "person_id", "left")
    reason = quarantine_reason(F.col(domain.date), F.coalesce(F.col("_known"), F.lit(False)))
    tagged = typed.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("written")).otherwise(F.lit("quarantined"))).drop("_known")

    def store_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/{table}", batch_id, ["outcome"])

    return [
        _start(raw, count_batch, f"{checkpoint_dir}/{table}/reads", f"ingest_reads_{table}", available_now=available_now),
        _start(tagged, store_batch, f"{checkpoint_dir}/{table}/rows", f"ingest_rows_{table}", available_now=available_now),
    ]


def ingest_report(spark: SparkSession, tables: list[str], out_dir: str) -> DataFrame:
    """Rows read, repeats dropped, rows quarantined and rows written per ingested table.

    One aggregation over the batch counts and the stored rows' outcome partitions (only the
    partition column is read, so the stored rows are counted from file metadata).
    """
    zero = F.lit(0).cast("long")
    parts = [spark.createDataFrame([(t, 0, 0, 0) for t in tables],
                                   "table_name string, rows_read bigint, written bigint, quarantined bigint")]
    for table in tables:
        reads_path, rows_path = f"{out_dir}/_reads/{table}", f"{out_dir}/{table}"
        if has_data(spark, reads_path):
            parts.append(spark.read.parquet(reads_path).select(
                F.lit(table).alias("table_name"), F.col("rows").cast("long").alias("rows_read"),
                zero.alias("written"), zero.alias("quarantined")))
        if has_data(spark, rows_path):
            outcome = F.col("outcome")
            parts.append(spark.read.parquet(rows_path).select(
                F.lit(table).alias("table_name"), zero.alias("rows_read"),
                (outcome == "written").cast("long").alias("written"),
                (outcome == "quarantined").cast("long").alias("quarantined")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    totals = union.groupBy("table_name").agg(*[F.sum(c).cast("long").alias(c)
                                               for c in ("rows_read", "written", "quarantined")])
    return totals.select("table_name", "rows_read",
                         (F.col("rows_read") - F.col("written") - F.col("quarantined")).alias("duplicates"),
                         "quarantined", "written")


# ---------------------------------------------------------------- live window visit summary

SUMMARY_KEYS = ["person_id", "window_id"]
SUMMARY_SCHEMA = StructType([
    StructField("person_id", LongType()),
    StructField("window_id", IntegerType()),
    StructField("ethnicity_concept_id", IntegerType()),
    StructField("race_concept_id", IntegerType()),
    StructField("gender_concept_id", IntegerType()),
    StructField("race_concept_name", StringType()),
    StructField("days_since_latest_visit", IntegerType()),
    StructField("number_of_visits", LongType()),
    StructField("visit_concept_name", LongType()),
    StructField("visit_duration", LongType()),
    StructField("death_in_next_window", IntegerType()),
    StructField("old", IntegerType()),
    StructField("inpatient_visit_count", LongType()),
    StructField("outpatient_visit_count", LongType()),
    StructField("er_visit_count", LongType()),
])


def visit_window_aggregates(visits: DataFrame, person: DataFrame, concept: DataFrame, death: DataFrame,
                            origin: dt.date = STREAM_ORIGIN, days: int = WINDOW_DAYS,
                            horizon: int = HORIZON_DAYS) -> DataFrame:
    """The streaming half of the summary: per person-window aggregates of distinct, known visits.

    Each visit is labelled on arrival (death 0 to horizon-1 days after its start), so the window
    label is a running maximum and every aggregate is one the state store can update in place.
    """
    origin_col = F.lit(origin).cast("date")
    v = conform(visits, "visit_occurrence").select(*VISIT_COLUMNS)
    v = v.where(F.col("visit_start_date").isNotNull() & (F.col("visit_start_date") >= origin_col))
    # Rows sharing a visit id are copies: one key per visit is an exact dedupe, however late the copy.
    v = v.dropDuplicates(["visit_occurrence_id"])
    v = v.join(person.select(F.col("person_id").cast("long").alias("person_id")).dropDuplicates(["person_id"]),
               "person_id", "left_semi")
    kinds = vocabulary_slice(concept, "Visit", "visit_concept_id", "visit_concept_name")
    v = v.join(kinds, "visit_concept_id", "left").join(death_dates(death), "person_id", "left")
    gap = F.datediff(F.col("death_date"), F.col("visit_start_date"))
    hit = F.when(F.col("death_date").isNotNull() & gap.between(0, horizon - 1), F.lit(1)).otherwise(F.lit(0))
    name = F.col("visit_concept_name")
    return (v.withColumn("window_id", window_index("visit_start_date", origin_col, days))
            .groupBy(*SUMMARY_KEYS).agg(
                F.max("visit_start_date").alias("latest_visit"),
                F.count(F.lit(1)).alias("number_of_visits"),
                F.count(name).alias("visit_concept_name"),
                F.sum(F.datediff("visit_end_date", "visit_start_date")).alias("_duration"),
                F.max(hit).alias("death_in_next_window"),
                F.count_if(name == F.lit(INPATIENT)).alias("inpatient_visit_count"),
                F.count_if(name == F.lit(OUTPATIENT)).alias("outpatient_visit_count"),
                F.count_if(name == F.lit(EMERGENCY)).alias("er_visit_count")))


def finish_summary(updates: DataFrame, person: DataFrame, concept: DataFrame, origin: dt.date = STREAM_ORIGIN,
                   days: int = WINDOW_DAYS) -> DataFrame:
    """The batch half: demographics, recency and age for the updated person-windows."""
    origin_col = F.lit(origin).cast("date")
    people = named_persons(person, concept).select("person_id", "year_of_birth", "ethnicity_concept_id", "race_concept_id",
                                                   "gender_concept_id", "race_concept_name")
    ws = F.date_add(origin_col, F.col("window_id") * F.lit(days))
    out = (updates.join(people, "person_id")
           .withColumn("race_concept_name", F.coalesce(F.col("race_concept_name"), F.lit("Unknown")))
           .withColumn("days_since_latest_visit", F.datediff(F.date_add(ws, days), F.col("latest_visit")))
           .withColumn("visit_duration", F.coalesce(F.col("_duration"), F.lit(0)).cast("long"))
           .withColumn("old", (F.year(ws) - F.col("year_of_birth")).cast("int"))
           .withColumn("death_in_next_window", F.col("death_in_next_window").cast("int")))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])


def start_window_visit_summary(spark: SparkSession, source: str, file_schema: StructType, person: DataFrame,
                               concept: DataFrame, death: DataFrame, out_dir: str, checkpoint: str,
                               files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream visits into the person-window summary kept under ``out_dir`` (one row per key)."""
    stream = file_stream(spark, source, file_schema, files_per_batch)
    updates = visit_window_aggregates(stream, person, concept, death)
    log = KeyedLog(out_dir, SUMMARY_KEYS)

    def upsert(df: DataFrame, batch_id: int) -> None:
        log.write(finish_summary(df, person, concept), batch_id)

    return _start(updates, upsert, checkpoint, "window_visit_summary", mode="update", available_now=available_now)


def current_window_visit_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedLog(out_dir, SUMMARY_KEYS).current(spark, SUMMARY_SCHEMA)


# ---------------------------------------------------------------- live deaths per month

MONTH_SCHEMA = StructType([StructField("month", IntegerType()), StructField("deaths", LongType())])


def start_deaths_by_month(spark: SparkSession, source: str, file_schema: StructType, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream death records into distinct decedents per month of ``death_datetime`` (null month kept)."""
    stream = file_stream(spark, source, file_schema, files_per_batch)
    # One key per (person, month): repeats and second records of a person never count twice.
    pairs = stream.select(F.col("person_id").cast("long").alias("person_id"),
                          F.month("death_datetime").alias("month")).dropDuplicates(["person_id", "month"])
    counts = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("deaths"))
    log = KeyedLog(out_dir, ["month"])

    def upsert(df: DataFrame, batch_id: int) -> None:
        log.write(df.select(F.col("month").cast("int"), F.col("deaths").cast("long")), batch_id)

    return _start(counts, upsert, checkpoint, "deaths_by_month", mode="update", available_now=available_now)


def current_deaths_by_month(spark: SparkSession, out_dir: str) -> DataFrame:
    return (KeyedLog(out_dir, ["month"]).current(spark, MONTH_SCHEMA)
            .orderBy(F.col("deaths").desc(), F.col("month").asc_nulls_last()))


__all__ = ["BATCH", "STREAM_ORIGIN", "file_stream", "run", "start_event_ingest", "ingest_report",
           "start_window_visit_summary", "current_window_visit_summary", "start_deaths_by_month",
           "current_deaths_by_month"]
