"""Column expressions shared by the operators. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_code(c: str | Column) -> Column:
    """A float-typed code or year as a nullable int: rounded half to even, null when out of int range.

    ``8527.0`` becomes 8527; NaN and values beyond the int range become null instead of failing
    the job under ANSI mode.
    """
    return F.bround(col(c).cast("double"), 0).try_cast("int")


def seeded_key(seed: int | str, c: str | Column) -> Column:
    """A reproducible pseudo-random order key: the first 15 hex digits of md5('<seed>:<value>') as a long.

    The same key can be computed in any SQL engine with md5, so seeded samples and splits are
    portable. Keys are uniform over [0, 16**15).
    """
    text = F.concat(F.lit(f"{seed}:"), col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


KEY_SPACE = 16 ** 15


def exact_age_years(reference: str | Column, birth_year: str | Column) -> Column:
    """Age in years: days since 1 January of the birth year, divided by 365.25."""
    born = F.make_date(col(birth_year), F.lit(1), F.lit(1))
    return F.datediff(col(reference), born).cast("double") / F.lit(365.25)


def window_index(date: str | Column, origin: str | Column, days: int) -> Column:
    """0-based index of the half-open tumbling window of ``days`` days, counted from ``origin``."""
    return F.floor(F.datediff(col(date), col(origin)) / F.lit(days)).cast("int")


def window_start(origin: str | Column, window_id: str | Column, days: int) -> Column:
    return F.date_add(col(origin), (col(window_id) * F.lit(days)).cast("int"))


def sorted_set(c: Column) -> Column:
    """Sorted distinct non-null values of ``c`` within a group (empty array when none)."""
    return F.array_sort(F.collect_set(c))


def text_bar(freq: Column, largest: Column, width: int = 30, mark: str = "■") -> Column:
    """A bar of ``mark`` scaled so the largest frequency gets ``width`` marks (halves to even)."""
    n = F.bround(F.try_divide(freq.cast("double"), largest.cast("double")) * F.lit(width), 0)
    return F.when(n.isNull(), F.lit("")).otherwise(F.repeat(F.lit(mark), n.cast("int")))
