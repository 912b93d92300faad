"""Contiguous ranges of an ordered table, for running sums and neighbours over all rows.

A window without a partition key would put the whole table into one task. Here approximate
quantiles of the order column cut the rows into ranges of similar size; windows run inside a
range, and one small value per range (its total, or its first row) joins the ranges together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RANGES = 65_536


def range_starts(df: DataFrame, order: str, rows_per_range: int = 500) -> list[int]:
    """Values of an integer column that start ranges of about ``rows_per_range`` rows each.

    The driver gets one number per range. The count of ranges stops growing at 65,536; ranges
    then hold more rows, and the windows over them spill to disk. The smallest value is never a
    start, so rows without a value and the smallest ones share range 0.
    """
    size = df.agg(F.count(order).alias("n"), F.min(order).alias("low")).first()
    n = min(MOST_RANGES, math.ceil((size.n or 0) / rows_per_range))
    if n < 2:
        return []
    cuts = df.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 10 * n).alias("c")).first().c
    return sorted({c for c in cuts if c > size.low})


def range_of(order: Column, starts: list[int]) -> Column:
    """Number of the range a value lies in; a two-level search, so wide cuts stay cheap per row."""
    if not starts:
        return F.lit(0)
    width = max(1, math.isqrt(len(starts)))
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]
    literal = lambda xs: F.array(*map(F.lit, xs)) if len(xs) < 500 else F.from_json(F.lit(str(xs)), "array<bigint>")
    heads = literal([g[0] for g in groups])
    group = F.size(F.filter(heads, lambda s: s <= order))  # 0: before all
    inside = F.size(F.filter(F.get(F.array(*map(literal, groups)), group - 1), lambda s: s <= order))
    return F.when(order.isNull() | (group < 1), 0).otherwise((group - 1) * width + inside)


def in_ranges(df: DataFrame, order: str, starts: list[int]) -> DataFrame:
    """Add ``_range``, and ``_guard`` rows that let a window look one row past its range.

    The first row of each range appears again, with ``_guard`` 1, at the end of the range before
    it; the first row of all appears again after the last one. A window over ``_range``, ordered
    by ``_guard`` and the order column, thus sees every row's successor.
    """
    low = df.agg(F.min(order).alias("low"), F.count_if(F.col(order).isNull()).alias("missing")).first()
    number = range_of(F.col(order), starts)
    is_first = F.col(order).isNull() if low.missing else F.col(order) == F.lit(low.low)
    place = lambda r, guard: F.struct(r.cast("int").alias("range"), F.lit(guard).alias("guard"))
    places = F.concat(
        F.array(place(number, 0)),
        F.when(F.col(order).isin(starts), F.array(place(number - 1, 1))).otherwise(F.array()) if starts else F.array(),
        F.when(is_first, F.array(place(F.lit(len(starts)), 1))).otherwise(F.array()),
    )
    return df.select("*", F.explode(places).alias("_p")).select(*df.columns, F.col("_p.range").alias("_range"), F.col("_p.guard").alias("_guard"))
