"""Loads that change what is stored: only rows that keep the declared keys, or only the useful columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.chains import chain_roots
from carepath.operators.integrity import references_of
from carepath.operators.joins import BROADCAST_MAX_BYTES, broadcast_if_small, value_bytes
from carepath.schemas import CLINICAL_TABLES, PRIMARY_KEYS, USEFUL_COLUMNS
from carepath.session import Scratch, work_path
from carepath.sources.sinks import materialize_table
from carepath.sources.tables import ClinicalTables, conform


def distinct_rows(table: DataFrame, scratch: Scratch) -> DataFrame:
    """Each row once. Few rows share their hash with another; only those move to be compared whole."""
    marked = table.withColumn("_hash", F.xxhash64(*table.columns))
    shared = scratch.store(marked.groupBy("_hash").agg(F.count("*").alias("_n")).filter("_n > 1").select("_hash"))
    if value_bytes(shared) > BROADCAST_MAX_BYTES:
        return table.distinct()
    shared = F.broadcast(shared)
    return marked.join(shared, "_hash", "left_anti").union(marked.join(shared, "_hash", "left_semi").distinct()).drop("_hash")


def _key_breakers(rows: DataFrame, key: str) -> DataFrame:
    """(_row, constraint) of the rows whose key is null or held by another row."""
    shared = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).filter("_n > 1 AND _key IS NOT NULL")
    held = rows.join(shared, F.col(key) == F.col("_key"), "left_semi")
    return rows.filter(F.col(key).isNull()).union(held).select("_row", F.lit(f"primary key {key}").alias("constraint"))


def _reference_breakers(rows: DataFrame, references: dict[str, str], kept: dict[str, DataFrame]) -> DataFrame:
    """(_row, constraint) of the rows with a reference that leads to no kept row.

    Distinct values are checked first, so a value that very many rows share costs one comparison.
    """
    cells = [F.struct(F.lit(column).alias("column"), F.lit(kind).alias("kind"), F.col(column).cast("long").alias("value"))
             for column, kind in references.items() if kind in kept]
    long = rows.select("_row", F.inline(F.array(*cells))).filter("value IS NOT NULL")
    broken = None
    for kind, keys in kept.items():
        values = long.filter(F.col("kind") == kind).select("kind", "value").distinct()
        lost = values.join(keys.select(F.col(keys.columns[0]).cast("long").alias("value")), "value", "left_anti").select("kind", "value")
        broken = lost if broken is None else broken.union(lost)
    return long.join(broadcast_if_small(broken), ["kind", "value"]).select("_row", F.concat(F.lit("reference "), "column").alias("constraint"))


def _broken_chains(visits: DataFrame) -> DataFrame:
    """(_row, constraint) of the visits whose chain of preceding visits leads to one that is not among them."""
    link = "preceding_visit_occurrence_id"
    roots = chain_roots(visits, keep=()).select("visit_occurrence_id", F.col("root_visit_occurrence_id").alias("_root"))
    starts = visits.filter(F.col(link).isNotNull()).select(F.col("visit_occurrence_id").alias("_root"))
    lost = roots.join(starts, "_root", "left_semi").select("visit_occurrence_id")
    return visits.join(lost, "visit_occurrence_id", "left_semi").select("_row", F.lit(f"reference {link}").alias("constraint"))


def constraint_checked_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the clinical tables under their declared keys; rows that break one are stored apart.

    Exact repeats count once. A kept row has a key that no other row of its table holds, and all its
    references lead to kept rows. So a refused person or visit also refuses its events, and a refused
    visit those that name it as preceding, however long the chain. Tables go to ``tables`` and refused
    rows, each with a constraint that it breaks, to ``quarantine`` under ``target_dir``; both are
    replaced whole. Returns rows read, repeated, refused and written per table.
    """
    scratch = Scratch(spark, "constraint-checked-load")
    t = ClinicalTables(spark, data_dir)
    base = target_dir or work_path(spark, "constraint_checked_load", data_dir)
    kept: dict[str, DataFrame] = {}
    counts = []
    for name in CLINICAL_TABLES:
        # The numbers hold from here on, since the rows are stored with them.
        rows = scratch.store(conform(distinct_rows(t.raw(name), scratch).withColumn("_row", F.monotonically_increasing_id()), name, keep=["_row"]))
        refused = None
        if name in PRIMARY_KEYS:
            refused = _key_breakers(rows, PRIMARY_KEYS[name])
            references = references_of(name, rows.columns)
            if references:
                refused = refused.union(_reference_breakers(rows, references, kept))
            refused = scratch.store(refused.groupBy("_row").agg(F.min("constraint").alias("constraint")))
            if name == "visit_occurrence":
                links = rows.select("_row", "visit_occurrence_id", "preceding_visit_occurrence_id")
                sound = scratch.store(links.join(broadcast_if_small(refused.select("_row")), "_row", "left_anti"))
                refused = scratch.store(refused.union(_broken_chains(sound)))
        # Few refused rows go to the others, which then stay where they are.
        good = rows if refused is None else rows.join(broadcast_if_small(refused.select("_row")), "_row", "left_anti")
        bad = rows.withColumn("constraint", F.lit(None).cast("string")).limit(0) if refused is None else rows.join(broadcast_if_small(refused), "_row")
        path = materialize_table(good.drop("_row"), f"{base}/tables/{name}.parquet", "concept_id" if name == "concept" else "person_id")
        bad.drop("_row").write.mode("overwrite").parquet(f"{base}/quarantine/{name}.parquet")
        written, different = spark.read.parquet(path), rows.count()
        kind = {"concept": "concept", "person": "person", "visit_occurrence": "visit"}.get(name)
        if kind:
            kept[kind] = written.select(PRIMARY_KEYS[name])
        read, stored = t.raw(name).count(), written.count()
        counts.append((name, read, read - different, different - stored, stored))
    scratch.release()
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, duplicates bigint, quarantined bigint, written bigint")


def useful_columns_warehouse(spark: SparkSession, data_dir: str, manifest: DataFrame | None = None, target_dir: str | None = None) -> DataFrame:
    """Write a lean copy of the tables with only the columns that a manifest marks as useful.

    ``manifest`` has a row per column: table, column and useful (boolean). Names are compared without
    regard to case, and columns that a table lacks are left out. Rows are copied as they are. The
    tables under ``target_dir`` are replaced whole. Tables without a useful column are not written.
    """
    base = target_dir or work_path(spark, "useful_columns_warehouse", data_dir)
    if manifest is None:
        chosen = {(table, column) for table, columns in USEFUL_COLUMNS.items() for column in columns}
    else:
        chosen = {(r.table.lower(), r.column.lower()) for r in manifest.filter("useful").select("table", "column").distinct().collect()}
    t, rows = ClinicalTables(spark, data_dir), []
    for name in CLINICAL_TABLES:
        if not any(table == name for table, _ in chosen):
            continue
        table = t.raw(name)
        columns = [c for c in table.columns if (name, c.lower()) in chosen]
        table.select(*columns).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
        rows.append((name, columns, spark.read.parquet(f"{base}/{name}.parquet").count()))
    return spark.createDataFrame(rows, "table_name string, columns array<string>, row_count bigint")
