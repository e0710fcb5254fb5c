"""Coded events in one long shape, and their per-key aggregates.

The four (or five) event tables are projected to a common long table
``(person_id, domain, event_date, concept_id, type_concept_id, status, quantity, allowed)`` and
unioned, so every framing of time aggregates all domains in a single grouped pass instead of one
shuffle and one join per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.columns import sorted_set
from carepath.schemas import Domain

EVENT_COLUMNS = ["person_id", "domain", "event_date", "concept_id", "type_concept_id", "status", "quantity", "allowed"]

AllowList = Mapping[str, Iterable[int]] | None


def exact_row_key(df: DataFrame) -> Column:
    """A 256-bit digest of the whole row, used to drop exact repeats without shuffling wide rows.

    Two rows get the same digest only when every column is equal (up to SHA-256 collisions), so
    deduplicating on (projected columns, digest) is deduplicating on whole rows while only the
    few projected columns move through the shuffle.
    """
    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    # Adding 0.0 turns -0.0 into 0.0, which grouping takes for the same value.
    cells = [(F.col(c) + F.lit(0).cast(t)).alias(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes]
    text = F.to_json(F.struct(*cells), {"timestampFormat": times, "timestampNTZFormat": times})
    return F.unhex(F.sha2(text, 256))


def allowed_codes(domain: Domain, allow: AllowList) -> Column:
    """True when the domain's concept code is on the allow-list (every code when there is no list)."""
    if allow is None:
        return F.lit(True)
    codes = sorted({int(c) for c in allow.get(domain.short, [])})
    if not codes:
        return F.lit(False)
    return F.col(domain.concept).isin(codes)


def domain_events(table: DataFrame, domain: Domain, allow: AllowList = None, dedupe: bool | None = None) -> DataFrame:
    """One event table in the long shape, with null dates removed.

    Exact repeated rows only change sums, so they are dropped (by whole-row digest) only for a
    domain that carries a summed quantity, unless ``dedupe`` says otherwise.
    """
    if dedupe is None:
        dedupe = domain.quantity is not None
    src = table
    if dedupe:
        src = table.withColumn("_row", exact_row_key(table))
    # Every column kept through the deduplication is fixed-width, so it runs as a hash
    # aggregation; the domain name (a string) is added after it.
    out = src.where(F.col(domain.date).isNotNull()).select(
        F.col("person_id").cast("long").alias("person_id"),
        F.col(domain.date).alias("event_date"),
        F.col(domain.concept).cast("int").alias("concept_id"),
        F.col(domain.type_concept).cast("int").alias("type_concept_id"),
        (F.col(domain.status).cast("int") if domain.status else F.lit(None).cast("int")).alias("status"),
        (F.col(domain.quantity).cast("double") if domain.quantity else F.lit(None).cast("double")).alias("quantity"),
        allowed_codes(domain, allow).alias("allowed"),
        *([F.col("_row")] if dedupe else []),
    )
    if dedupe:
        out = out.dropDuplicates(["_row"]).drop("_row")
    return out.select("person_id", F.lit(domain.name).alias("domain"), *[c for c in EVENT_COLUMNS[2:]])


def all_domain_events(tables: Mapping[str, DataFrame], domains: list[Domain], allow: AllowList = None) -> DataFrame:
    """The long event table over several domains (``tables`` maps table name to DataFrame)."""
    parts = [domain_events(tables[d.table], d, allow) for d in domains]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def long_aggregates(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and domain: latest date, allow-listed code set, type set, largest status, quantity total.

    Code sets are sorted distinct non-null codes; the allow-list filters concept codes only. The
    quantity total is 0 when every quantity is null, and null for domains without quantities.
    """
    return events.groupBy(*keys, "domain").agg(
        F.max("event_date").alias("latest_date"),
        sorted_set(F.when(F.col("allowed"), F.col("concept_id"))).alias("concept_ids"),
        sorted_set(F.col("type_concept_id")).alias("type_concept_ids"),
        F.max("status").alias("condition_status_concept_id"),
        F.when(F.col("domain") == F.lit("drug_exposure"),
               F.coalesce(F.sum("quantity"), F.lit(0.0))).alias("total_quantity"),
    )


def wide_aggregates(events: DataFrame, keys: list[str], domains: list[Domain]) -> DataFrame:
    """Per key, one set of columns per domain, from one grouped pass over the long event table.

    Columns: ``latest_<domain>``, ``<domain>_concept_ids``, ``<domain>_type_concept_ids``, plus
    ``condition_status_concept_id`` and ``total_quantity_of_drugs`` (null when the domain has no
    event in the group; 0 when its quantities are all null).
    """
    aggs = []
    for d in domains:
        is_d = F.col("domain") == F.lit(d.name)
        aggs.append(F.max(F.when(is_d, F.col("event_date"))).alias(f"latest_{d.name}"))
        aggs.append(sorted_set(F.when(is_d & F.col("allowed"), F.col("concept_id"))).alias(f"{d.name}_concept_ids"))
        aggs.append(sorted_set(F.when(is_d, F.col("type_concept_id"))).alias(f"{d.name}_type_concept_ids"))
        if d.status:
            aggs.append(F.max(F.when(is_d, F.col("status"))).alias("condition_status_concept_id"))
        if d.quantity:
            aggs.append(F.when(F.max(is_d.cast("int")) == 1,
                               F.coalesce(F.sum(F.when(is_d, F.col("quantity"))), F.lit(0.0)))
                        .alias("total_quantity_of_drugs"))
    return events.groupBy(*keys).agg(*aggs)


def daily_aggregates(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, domain and event date: allow-listed code set, type set, largest status, quantity sum.

    A map-side combined first step for framings that must compare each event's date with a
    per-person value (the lookback anchor): a person's events shrink to at most one row per
    domain and date before any join, so even a person holding a large share of all events
    reaches the join as a few thousand rows. ``wide_from_daily`` finishes the aggregation.
    """
    return events.groupBy(*keys, "domain", "event_date").agg(
        F.collect_set(F.when(F.col("allowed"), F.col("concept_id"))).alias("concept_ids"),
        F.collect_set("type_concept_id").alias("type_concept_ids"),
        F.max("status").alias("status"),
        F.sum("quantity").alias("quantity"),
    )


def wide_from_daily(daily: DataFrame, keys: list[str], domains: list[Domain]) -> DataFrame:
    """``wide_aggregates`` over the rows of ``daily_aggregates``: the same columns and values."""
    def merged(c: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))

    aggs = []
    for d in domains:
        is_d = F.col("domain") == F.lit(d.name)
        aggs.append(F.max(F.when(is_d, F.col("event_date"))).alias(f"latest_{d.name}"))
        aggs.append(merged(F.when(is_d, F.col("concept_ids"))).alias(f"{d.name}_concept_ids"))
        aggs.append(merged(F.when(is_d, F.col("type_concept_ids"))).alias(f"{d.name}_type_concept_ids"))
        if d.status:
            aggs.append(F.max(F.when(is_d, F.col("status"))).alias("condition_status_concept_id"))
        if d.quantity:
            aggs.append(F.when(F.max(is_d.cast("int")) == 1,
                               F.coalesce(F.sum(F.when(is_d, F.col("quantity"))), F.lit(0.0)))
                        .alias("total_quantity_of_drugs"))
    return daily.groupBy(*keys).agg(*aggs)
