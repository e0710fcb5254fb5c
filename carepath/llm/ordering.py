"""Positions in a huge ordered table, without one task ever holding the whole order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.session import Scratch

#: Slices of the order that are sorted apart. Only their totals meet in one task.
SLICES = 4096


def unit_hash(*columns: str | Column) -> Column:
    """A number from 0 up to 1, uniform over the distinct values of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def with_position(frame: DataFrame, group: str, place: str, weight: str, *ties: str) -> DataFrame:
    """Adds each row's position in the order of ``place``, ``ties`` within its ``group``.

    ``place`` is a number from 0 up to 1, spread evenly over the rows of a group. New columns:
    ``rank`` (rows before), ``before`` (their summed ``weight``), ``n_rows`` and ``total`` of the
    group. A group of any size is sorted in slices, which a count of each slice puts together.
    """
    rows = frame.withColumn("slice", F.least(F.floor(F.col(place) * SLICES), F.lit(SLICES - 1)))
    counted = rows.groupBy(group, "slice").agg(F.count("*").alias("n"), F.sum(weight).alias("w"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(
        group, "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w_before"),
        F.sum("n").over(whole).alias("n_rows"), F.sum("w").over(whole).alias("total"))
    inside = Window.partitionBy(group, "slice").orderBy(place, *ties)
    above = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("rank", F.row_number().over(inside) - 1)
        .withColumn("before", F.coalesce(F.sum(weight).over(above), F.lit(0)))
        .join(starts, [group, "slice"])
        .withColumn("rank", F.col("rank") + F.col("n_before"))
        .withColumn("before", F.col("before") + F.col("w_before"))
        .drop("slice", "n_before", "w_before")
    )


#: Places of a group that ``with_earlier`` adds up in one window.
SEGMENT = 4096


def placed(frame: DataFrame, scratch: Scratch, group: str, *order: str) -> DataFrame:
    """Adds each row's ``place`` (from 0) in the order of ``order`` within its ``group``, nulls first.

    The rows are sorted over all tasks at once, so a group of any size is shared among them. Also
    added are the ``size`` of the group and ``tree``, a number of the group that ascends with it.
    Sorting reads ``frame`` twice, so give a stored table.
    """
    rows = frame.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = scratch.store(rows.select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("row")))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "slice").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        F.col(group).alias("part_of"), F.col("slice").alias("part"), F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    joined = rows.join(parts, (F.col("slice") == F.col("part")) & F.col(group).eqNullSafe(F.col("part_of")))
    return joined.select(*frame.columns, "tree", "size", (F.col("row") + F.col("shift")).alias("place"))


def with_earlier(frame: DataFrame, group: str, place: str, **totals: tuple[Callable[[str], Column], str]) -> DataFrame:
    """Adds totals over the earlier rows of each row's ``group``, 0 for its first.

    ``totals`` names each new column with an aggregate, sum or bit_xor, and the column it runs over.
    ``place`` counts the rows of a group from 0. Long groups are added up in segments.
    """
    above = Window.unboundedPreceding, -1
    inside = Window.partitionBy(group, "segment").orderBy(place).rowsBetween(*above)
    earlier = Window.partitionBy(group).orderBy("segment").rowsBetween(*above)
    rows = frame.withColumn("segment", F.floor(F.col(place) / SEGMENT))
    parts = rows.groupBy(group, "segment").agg(*[total(column).alias(f"{name}_part") for name, (total, column) in totals.items()])
    parts = parts.select(group, "segment", *[total(f"{name}_part").over(earlier).alias(f"{name}_before") for name, (total, _) in totals.items()])
    rows = rows.select("*", *[total(column).over(inside).alias(f"{name}_inside") for name, (total, column) in totals.items()])
    zero = F.lit(0).cast("long")

    def both(name: str, total: Callable) -> Column:
        a, b = F.coalesce(f"{name}_before", zero), F.coalesce(f"{name}_inside", zero)
        return (a.bitwiseXOR(b) if total is F.bit_xor else a + b).alias(name)

    return rows.join(parts, [group, "segment"]).select(*frame.columns, *[both(name, total) for name, (total, _) in totals.items()])


#: A key with more than one in this many of all rows is hot. Its rows are dealt to this many groups.
HOT = 1000
COPIES = 64


def join_to_one(many: DataFrame, one: DataFrame, key: str, rows: str, how: str = "left") -> DataFrame:
    """``many`` joined with the row of ``one`` that has its ``key``, without gathering a hot key in one task.

    ``rows`` is the column of ``one`` that tells how many rows of ``many`` have the key; it is left
    out of the result. Rows of a hot key are dealt to several groups by their hash, and each group
    has a copy of the one row. Fewer than ``HOT`` keys can be hot, so their list goes to every task.
    ``one`` is read several times, so give a stored table.
    """
    total = one.agg(F.sum(rows)).first()[0] or 0
    hot = F.col(rows) * HOT > total
    copies = F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))).alias("copy")
    listed = F.broadcast(one.filter(hot).select(key, F.lit(True).alias("hot")))
    group = F.when(F.col("hot"), F.pmod(F.xxhash64(*many.columns), F.lit(COPIES)).cast("int")).otherwise(0)
    dealt = many.join(listed, key, "left").select(*many.columns, group.alias("copy"))
    return dealt.join(one.select(*[c for c in one.columns if c != rows], copies), [key, "copy"], how).drop("copy")
