"""Bringing a store of result tables up to date with only the rows that changed.

The difference between two versions of a table is itself a table: the changed rows with ``change``
(``insert``, ``update`` or ``delete``), ``copies`` (how many the table holds afterwards) and
``changed`` (how many came, went or were altered). It says what holds after it rather than what to
add, so applying it twice does no harm.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import timestamp_literal
from fleetscope.operators.scalars import with_one_row
from fleetscope.operators.telemetry import to_telemetry
from fleetscope.plans.refresh import RESULT_TABLES, read_result_table, replace_result_tables
from fleetscope.session import run_together
from fleetscope.sources.tables import read_table, replace_table

# What tells the rows of a result table apart. Alerts have no key: equal ones are counted.
KEYS = {
    "decay_summary": ["hour"],
    "hex_demand": ["hex_q", "hex_r"],
    "idle_alerts": None,
    "station_crowding": ["station_id"],
    "ghost_bikes": ["bike_id"],
    "station_churn": ["station_id"],
}
CLOSE = 1e-9
# Equal rows are written out in arrays of this length.
COPIES = 100_000


def _same(a: Column, b: Column, dtype: str) -> Column:
    if dtype not in ("double", "float"):
        return a.eqNullSafe(b)
    near = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * CLOSE
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def _matched(keys: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys])


def table_changes(old: DataFrame, new: DataFrame, keys: list[str] | None) -> DataFrame:
    """The rows in which two versions of a table differ.

    NULL keys equal each other. Doubles that differ by no more than rounding are equal. Without
    ``keys`` whole rows are compared, copy by copy.
    """
    columns = new.columns
    if keys is None:
        keys = columns
        old, new = (df.groupBy(*columns).agg(F.count("*").alias("copies")) for df in (old, new))
    else:
        old, new = (df.select(*columns, F.lit(1).cast("long").alias("copies")) for df in (old, new))
    had, has = (F.coalesce(F.col(f"{side}.copies"), F.lit(0)) for side in ("o", "n"))
    differs = reduce(Column.__or__, [~_same(F.col(f"o.{c}"), F.col(f"n.{c}"), t) for c, t in new.dtypes if c not in keys and c != "copies"], F.lit(False))
    change = F.when(has > had, "insert").when(has < had, "delete").when(differs, "update")
    rows = old.alias("o").join(new.alias("n"), _matched(keys), "full_outer").select(
        *[F.when(has > 0, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in columns],
        change.alias("change"), has.alias("copies"), F.greatest(F.abs(has - had), F.lit(1)).alias("changed"),
    )
    return rows.where(F.col("change").isNotNull())


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str] | None) -> DataFrame:
    """A table after the :func:`table_changes` made to it."""
    kept = old.alias("o").join(changes.alias("n"), _matched(keys or old.columns), "left_anti")
    there = changes.where(F.col("copies") > 0)
    blocks = there.select(*old.columns, "copies", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES))).alias("_first"))
    size = F.least(F.lit(COPIES), F.col("copies") - F.col("_first")).cast("int")
    return kept.unionByName(blocks.select(*old.columns, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).drop("_copy"))


def send_changes(spark: SparkSession, readings: DataFrame, root: str, last, now) -> DataFrame:
    """Bring result tables computed as of ``last`` up to ``now`` through their changed rows.

    The tables in use (``<root>/old``) rest on the readings fetched before ``last``, those of the new
    refresh (``<root>/new``) on all. Only rows that differ are stored, in ``<root>/changes``, and
    applied to the old tables, which gives ``<root>/served``. Returns how many rows of each table
    were inserted, updated, deleted and left alone.
    """
    replace_result_tables(spark, to_telemetry(readings.where(F.col("fetched_at") < timestamp_literal(last))), f"{root}/old", last)
    replace_result_tables(spark, to_telemetry(readings), f"{root}/new", now)

    def send(name: str) -> None:
        old, new = (read_result_table(spark, f"{root}/{version}", name) for version in ("old", "new"))
        replace_table(table_changes(old, new, KEYS[name]), f"{root}/changes/{name}")
        replace_table(apply_changes(old, read_table(spark, f"{root}/changes/{name}"), KEYS[name]), f"{root}/served/{name}")

    run_together(spark, [partial(send, name) for name in RESULT_TABLES])
    counts = []
    for name in RESULT_TABLES:
        new, changes = read_result_table(spark, f"{root}/new", name), read_table(spark, f"{root}/changes/{name}")
        of = lambda kind: F.coalesce(F.sum(F.when(F.col("change") == kind, F.col("changed"))), F.lit(0))
        sent = changes.agg(of("insert").alias("inserted"), of("update").alias("updated"), of("delete").alias("deleted"))
        total = new.agg(F.count("*").alias("_rows"))
        counts.append(with_one_row(sent, total).select(
            F.lit(name).alias("table_name"), "inserted", "updated", "deleted", (F.col("_rows") - F.col("inserted") - F.col("updated")).alias("unchanged")
        ))
    return reduce(DataFrame.unionByName, counts)
