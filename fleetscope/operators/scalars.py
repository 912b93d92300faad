"""Attaching whole-table figures (means, maxima, totals) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row) to every row of ``df``.

    A global aggregate always has one row, so broadcasting it is bounded; the join key is a
    constant, and each task joins its own rows locally.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
