"""Column profiling: descriptive statistics with exact quantiles, histograms, type narrowing, recodings.

Exact quantiles come from counts of the distinct values and their running totals, for all wanted
ranks in one pass; only the values at those ranks reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.metrics import running_totals


def exact_quantiles(values: DataFrame, x: str, qs: list[float], n: int) -> list[float | None]:
    """Linearly interpolated quantiles at positions q * (n - 1) of the ``n`` sorted non-null values."""
    if n == 0:
        return [None for _ in qs]
    places = [q * (n - 1) for q in qs]
    ranks = sorted({r for p in places for r in (math.floor(p), math.ceil(p))})
    counts = values.groupBy(F.col(x).alias("threshold")).agg(F.count(F.lit(1)).alias("pos"), F.lit(0).cast("long").alias("neg"))
    # ``tp`` values are as large or larger, so this one covers the ranks from n - tp on.
    covered = running_totals(counts).select("threshold", (F.lit(n) - F.col("tp")).alias("first"), "pos")
    rank = F.explode(F.array(*[F.lit(r).cast("long") for r in ranks])).alias("rank")
    found = covered.select("*", rank).where("rank >= first and rank < first + pos").collect()
    at = {r["rank"]: r["threshold"] for r in found}
    return [float(at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p - math.floor(p))) for p in places]


def describe_column(df: DataFrame, column: str) -> dict:
    """Count, mean, sample deviation, min, quartiles and max of one numeric column's non-null values."""
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
                 F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n = s["n"]
    p25, p50, p75 = exact_quantiles(vals, "x", [0.25, 0.5, 0.75], n)
    return {"count": n, "mean": s["mean"], "stddev": s["sd"] if n >= 2 else None, "min": s["lo"],
            "p25": p25, "p50": p50, "p75": p75, "max": s["hi"]}


def describe_texts(df: DataFrame) -> DataFrame:
    """Per text column: non-null values, distinct ones, the most frequent (the smallest on ties) and its count.

    All columns are counted together in one pass. Values are compared exactly, long texts as a whole,
    and equal ones are combined before they are sent anywhere.
    """
    names = [c for c, t in df.dtypes if t == "string"]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, count bigint, distinct_values bigint, top string, freq bigint")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names]))
    values = df.select(cells).groupBy("column_name", "value").agg(F.count("value").alias("n"))
    # An empty column keeps its row through the group of its nulls, which counts for nothing.
    place = F.struct(-F.col("n"), "value")
    known = values.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count("value").alias("distinct_values"), F.min(F.when(F.col("value").isNotNull(), place)).alias("first"))
    found = known.select("column_name", "count", "distinct_values", F.col("first.value").alias("top"), (-F.col("first.col1")).alias("freq"))
    frame = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return frame.join(found, "column_name", "left").fillna(0, ["count", "distinct_values"])


def value_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max], the last bin closed; every bin reported, empty ones too."""
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    schema = "bin int, bin_low double, bin_high double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if hi == lo:
        return vals.agg(F.lit(0).alias("bin"), F.lit(lo).alias("bin_low"), F.lit(lo).alias("bin_high"),
                        F.count(F.lit(1)).alias("count"))
    b = F.least(F.lit(bins - 1), F.floor((F.col("x") - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo))).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = (hi - lo) / bins
    # The bin frame holds exactly ``bins`` rows, fixed by the histogram's definition.
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


INT_RANGES = [("tinyint", -2 ** 7, 2 ** 7 - 1), ("smallint", -2 ** 15, 2 ** 15 - 1),
              ("int", -2 ** 31, 2 ** 31 - 1), ("bigint", -2 ** 63, 2 ** 63 - 1)]


def narrow_types(df: DataFrame) -> list[tuple[str, str]]:
    """The narrowest lossless type of each numeric column, from one aggregate over the table.

    0/1 columns become boolean; whole numbers the first integer type holding their range; other
    values float when every value survives a round trip through 32-bit float, else double.
    """
    numeric = [(c, t) for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    aggs = []
    for c, _ in numeric:
        x = F.col(c)
        xd = x.cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.count_if(~x.isin(0, 1)).alias(f"{c}__not01"),
                 F.count_if(xd != F.floor(xd).cast("double")).alias(f"{c}__frac"),
                 F.count_if(xd.cast("float").cast("double") != xd).alias(f"{c}__notfloat")]
    if not aggs:
        return []
    row = df.agg(*aggs).first()
    out = []
    for c, t in numeric:
        if row[f"{c}__n"] == 0:
            out.append((c, t))
        elif row[f"{c}__not01"] == 0:
            out.append((c, "boolean"))
        elif row[f"{c}__frac"] == 0:
            lo, hi = row[f"{c}__min"], row[f"{c}__max"]
            out.append((c, next(name for name, a, b in INT_RANGES if a <= lo and hi <= b)))
        elif row[f"{c}__notfloat"] == 0:
            out.append((c, "float"))
        else:
            out.append((c, "double"))
    return out


def _value_key(df: DataFrame, c: str) -> F.Column:
    """A string standing for one cell, equal exactly when Spark's grouping calls two cells equal.

    Nulls are a value of their own; -0.0 and 0.0 are one value, as in grouping.
    """
    col = F.col(c)
    t = dict(df.dtypes)[c]
    if t in ("double", "float"):
        col = F.when(col == F.lit(0), F.lit(0).cast(t)).otherwise(col)
    return F.to_json(F.struct(col.alias("v")))


def _long_values(df: DataFrame, keys: list[F.Column]) -> DataFrame:
    """(slot, value) for every row and key: one unpivot, then distinct with map-side combining."""
    cells = F.array(*[F.struct(F.lit(i).alias("slot"), k.alias("value")) for i, k in enumerate(keys)])
    return df.select(F.inline(cells)).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))


def duplicate_columns(df: DataFrame, columns: list[str]) -> list[tuple[str, str]]:
    """Columns that are a one-to-one recoding of an earlier column, with the earliest such column.

    A recoding has as many distinct values as its original and the same multiset of value
    frequencies. Both are computed for every column in one pass over a long (column, value)
    form, and the frequency multiset is compared by an order-free sum of hashed frequencies (equal
    multisets always agree, so no recoding is missed). Only pairs passing both are checked
    exactly: distinct (a, b) pairs must number as many as the values of a. No step copies a row
    once per aggregate, as several distinct counts in one aggregation would.
    """
    if not columns:
        return []
    keys = {c: _value_key(df, c) for c in columns}
    freq = _long_values(df, [keys[c] for c in columns])
    sig_rows = freq.groupBy("slot").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.pmod(F.xxhash64("n"), F.lit(2_147_483_647))).alias("signature")).collect()
    sig = {columns[r["slot"]]: (r["distinct_values"], r["signature"]) for r in sig_rows}
    pairs = [(a, b) for j, b in enumerate(columns) for a in columns[:j] if sig[a] == sig[b]]
    if not pairs:
        return []
    joint = _long_values(df, [F.concat_ws("\u0001", keys[a], keys[b]) for a, b in pairs])
    pair_counts = {r["slot"]: r["d"] for r in joint.groupBy("slot").agg(F.count(F.lit(1)).alias("d")).collect()}
    found: dict[str, str] = {}
    for i, (a, b) in enumerate(pairs):
        if pair_counts[i] == sig[a][0] and b not in found:
            found[b] = a
    return [(b, found[b]) for b in columns if b in found]