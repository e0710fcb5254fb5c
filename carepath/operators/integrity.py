"""Integrity audits that return violations instead of rejecting rows.

Declared keys, references and vocabulary rules are checked as Spark jobs: every audit
pre-aggregates the checked values (one row per distinct value) before comparing them with the
parent keys, so a hot value such as concept 0 costs one row, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.columns import to_int_code
from carepath.operators.events import exact_row_key
from carepath.schemas import EVENT_DOMAINS


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are null or held by two or more rows: (table_name, key_value, row_count)."""
    counts = table.groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "row_count")


def check_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    parts = [key_violations(tables[t], t, k) for t, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def references_of(table_name: str, columns: Sequence[str]) -> dict[str, str]:
    """The declared references of a table: column to the kind of key it points at (person, visit or concept)."""
    if table_name in ("concept", "death"):
        return {}
    refs = {c: "concept" for c in columns if c.endswith("_concept_id")
            and not (table_name == "visit_occurrence" and c == "admitting_source_concept_id")}
    if table_name != "person":
        refs["person_id"] = "person"
    if table_name in [d.table for d in EVENT_DOMAINS]:
        refs["visit_occurrence_id"] = "visit"
    if table_name == "visit_occurrence":
        refs["preceding_visit_occurrence_id"] = "visit"
    return refs


def reference_values(table: DataFrame, table_name: str, references: Mapping[str, str],
                     float_columns: set[str] = frozenset()) -> DataFrame:
    """Distinct non-null (table_name, column_name, parent, value, rows) of one table's references.

    ``references`` maps each reference column to the kind of key it points at (for example
    ``person``, ``visit`` or ``concept``). The table is read once for all its references.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("parent"),
                      (to_int_code(c) if c in float_columns else F.col(c)).cast("long").alias("value"))
             for c, kind in references.items()]
    long = table.select(F.inline(F.array(*cells)))
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "parent", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "parent", "value", "rows"))


def parent_keys(parents: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (parent, value) over every parent kind; each DataFrame holds its key in its first column."""
    parts = [df.select(F.lit(kind).alias("parent"), F.col(df.columns[0]).cast("long").alias("value"))
             for kind, df in parents.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def orphans(refs: DataFrame, parents: DataFrame) -> DataFrame:
    """Per table and column: rows and distinct values whose value has no parent key of its kind.

    ``refs`` stacks ``reference_values`` of every child table, so all references meet the parent
    keys in one anti join, and each parent key set is shuffled once for the whole audit.
    """
    missing = refs.join(parents, ["parent", "value"], "left_anti")
    return missing.groupBy("table_name", "column_name").agg(
        F.sum("rows").cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))


def concept_rules() -> list[tuple[str, F.Column]]:
    """The vocabulary's NOT NULL, length and CHECK rules as (name, condition that must hold)."""
    c = F.col
    rules = [(f"not_null_{n}", c(n).isNotNull()) for n in ("concept_id", "concept_name", "vocabulary_id", "table_name")]
    limits = [("concept_name", 2000), ("domain_id", 20), ("vocabulary_id", 20), ("table_name", 20),
              ("concept_class_id", 20), ("standard_concept", 1), ("invalid_reason", 1), ("concept_code", 50)]
    rules += [(f"length_{n}", F.char_length(c(n)) <= F.lit(m)) for n, m in limits]
    rules += [
        ("chk_c_concept_name", c("concept_name") != F.lit("")),
        ("chk_c_standard_concept", F.coalesce(c("standard_concept"), F.lit("C")).isin("C", "S")),
        ("chk_c_concept_code", c("concept_code") != F.lit("")),
        ("chk_c_invalid_reason", F.coalesce(c("invalid_reason"), F.lit("D")).isin("D", "U")),
    ]
    return rules


def check_rules(df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """Violating rows per rule, all in one pass; a rule that evaluates to null passes."""
    counts = df.agg(*[F.count_if(~cond).alias(name) for name, cond in rules])
    names = [n for n, _ in rules]
    return counts.unpivot([], names, "rule", "violating_rows").select(
        "rule", F.col("violating_rows").cast("long").alias("violating_rows"))


def table_profile(df: DataFrame, table_name: str, date: F.Column) -> DataFrame:
    """Rows, distinct rows, distinct persons and the range of the main date, in one aggregate."""
    return df.select(exact_row_key(df).alias("_row"), "person_id", date.alias("_d")).agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("_row").alias("distinct_rows"),
        F.count_distinct("person_id").alias("distinct_persons"),
        F.min("_d").alias("min_date"), F.max("_d").alias("max_date"))
