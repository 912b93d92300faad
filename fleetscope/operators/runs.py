"""Fetched snapshots (runs) over time: gaps, inferred trips, utilisation and per-run series.

A snapshot is a ``run_id`` timed by the least ``fetched_at`` of its rows; snapshots are ordered
by that time, then by ``run_id``. Their global positions come from a distributed sort: after
a range-partitioned ``orderBy`` each row's position inside its partition is known, and the
partitions' row counts (one row per partition) give the offsets. No step gathers the runs in
one task or on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import hour_of, seconds_between
from fleetscope.operators.telemetry import to_telemetry
from fleetscope.session import new_work_dir, shared_dir

# Rows of one task, about, where nearly every row is a group of its own.
TASK_ROWS = 500_000
_PID = "_ord_pid"
_MID = "_ord_mid"


def with_global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add a 1-based position in the global ``order`` (which must be total), without a
    single-partition window. The sorted frame is checkpointed so positions stay stable if
    tasks are re-run."""
    shared_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted frame: bounded by the partition count.
    offsets = per_part.select(
        _PID, F.coalesce(F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    first_id = F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranked.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_off") + (F.col(_MID) - first_id) + F.lit(1))
        .drop(_PID, _MID, "_off")
    )


def snapshot_times(readings: DataFrame) -> DataFrame:
    """One row per run: ``run_id``, ``fetched_at`` (least) and its global ``position``.

    The table is stored, so that Spark knows how small it is and joins it without moving readings.
    """
    runs = readings.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    stored = new_work_dir(readings.sparkSession, "snapshot-times")
    with_global_position(runs, [F.col("fetched_at").asc(), F.col("run_id").asc()]).write.parquet(stored)
    return readings.sparkSession.read.parquet(stored)


def fetch_gaps(readings: DataFrame, expected_interval_s: int = 120) -> DataFrame:
    """Consecutive snapshots further apart than twice the expected fetch interval."""
    runs = snapshot_times(readings)
    prev = runs.select(F.col("run_id").alias("prev_run"), F.col("fetched_at").alias("prev_at"), (F.col("position") + 1).alias("position"))
    pairs = prev.join(runs.select(F.col("run_id").alias("next_run"), F.col("fetched_at").alias("next_at"), "position"), "position")
    gap = seconds_between("next_at", "prev_at")
    return pairs.where(gap > F.lit(2 * expected_interval_s)).select(
        "prev_run", "next_run", "prev_at", "next_at", F.floor(gap).cast("long").alias("gap_seconds")
    )


def _listings(readings: DataFrame) -> DataFrame:
    """Distinct (vehicle, run) listings with the run's time and position."""
    pairs = readings.where(F.col("bike_id").isNotNull()).select("bike_id", "run_id").distinct()
    return pairs.join(snapshot_times(readings), "run_id")


def inferred_trips(readings: DataFrame) -> DataFrame:
    """Vehicles that left the feed and reappeared later: one trip per absence.

    A vehicle is listed at most once per run, so its series of listings is bounded by the
    number of fetches, not by data volume; an ordinary per-vehicle window suffices.
    """
    w = Window.partitionBy("bike_id").orderBy("position")
    seq = _listings(readings).select(
        "bike_id",
        F.lag("run_id").over(w).alias("from_run"),
        F.col("run_id").alias("to_run"),
        F.lag("fetched_at").over(w).alias("start_at"),
        F.col("fetched_at").alias("end_at"),
        (F.col("position") - F.lag("position").over(w) - 1).alias("missed_runs"),
    )
    return seq.where(F.col("missed_runs") > 0).select("bike_id", "from_run", "to_run", "start_at", "end_at", "missed_runs")


def trips_by_hour(readings: DataFrame) -> DataFrame:
    """Inferred trips started per UTC hour, with the distinct vehicles making them."""
    trips = inferred_trips(readings)
    pairs = trips.groupBy(hour_of("start_at").alias("hour"), "bike_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("hour").agg(F.sum("_n").alias("trips"), F.count(F.lit(1)).alias("bikes"))


def bike_utilisation(readings: DataFrame) -> DataFrame:
    """Per vehicle, the share of snapshots since its first listing in which it was absent."""
    per_bike = _listings(readings).groupBy("bike_id").agg(
        F.min("position").alias("_first"), F.max("position").alias("_last"), F.count(F.lit(1)).alias("listed_runs")
    )
    span = F.col("_last") - F.col("_first") + 1
    return per_bike.select(
        "bike_id",
        span.alias("span_runs"),
        "listed_runs",
        ((span - F.col("listed_runs")) / span).alias("away_share"),
    )


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` over so many tasks that none has to hold many groups."""
    return rows.repartition(math.ceil(rows.count() / TASK_ROWS) or 1, *keys)


def fleet_availability_series(readings: DataFrame) -> DataFrame:
    """Per snapshot: vehicles listed, reserved, disabled and available (both flags false).

    A snapshot seldom lists a vehicle twice, so rows are dealt out before they are grouped: grouping
    them where they are read would hold nearly all of them in memory and save nothing.
    """
    dealt = readings.select("run_id", "bike_id", "fetched_at", "is_reserved", "is_disabled").transform(_dealt, "run_id", "bike_id")
    per_bike = dealt.groupBy("run_id", "bike_id").agg(
        F.min("fetched_at").alias("_at"),
        F.max(F.col("is_reserved")).alias("_res"),
        F.max(F.col("is_disabled")).alias("_dis"),
        F.max(~F.col("is_reserved") & ~F.col("is_disabled")).alias("_avail"),
    )
    has_bike = F.col("bike_id").isNotNull()
    return per_bike.groupBy("run_id").agg(
        F.min("_at").alias("fetched_at"),
        F.count("bike_id").alias("listed"),
        F.count(F.when(has_bike & F.col("_res"), 1)).alias("reserved"),
        F.count(F.when(has_bike & F.col("_dis"), 1)).alias("disabled"),
        F.count(F.when(has_bike & F.col("_avail"), 1)).alias("available"),
    )


def station_occupancy_series(readings: DataFrame) -> DataFrame:
    """Distinct vehicles listed at each station in every snapshot."""
    runs = readings.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    pairs = readings.where(F.col("station_id").isNotNull()).groupBy("run_id", "station_id", "bike_id").agg(F.count(F.lit(1)).alias("_n"))
    per_station = pairs.groupBy("run_id", "station_id").agg(F.count("bike_id").alias("bikes"))
    return per_station.join(runs, "run_id").select("run_id", "fetched_at", "station_id", "bikes")


def latest_snapshot_crowding(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Vehicles at each station in the newest snapshot, and how full its docks are in percent
    (NULL where the registry knows no capacity)."""
    newest = readings.groupBy("run_id").agg(F.min("fetched_at").alias("_at")).agg(F.max(F.struct("_at", "run_id")).alias("_run")).select("_run.run_id")
    listed = readings.join(F.broadcast(newest), "run_id", "left_semi")
    docks = stations.where(F.col("capacity") > 0).select("station_id", "capacity")
    pct = F.col("bikes") * F.lit(100.0) / F.col("capacity")
    return station_occupancy_series(listed).join(docks, "station_id", "left").select("station_id", "bikes", pct.alias("pct_full"))


def repeated_runs_report(readings: DataFrame) -> DataFrame:
    """Runs holding at least one row more than once (all columns equal, NULL equal to NULL).

    Few rows repeat, so they are dealt out before they are grouped, as in
    :func:`fleet_availability_series`.
    """
    cols = readings.columns
    copies = _dealt(readings, "run_id", "bike_id", "last_updated_dt").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_run = copies.groupBy("run_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.max("_copies").alias("_most")
    )
    return per_run.where(F.col("_most") > 1).select(
        "run_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
    )


def staleness_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per snapshot: approximate median and 95th percentile of reading age in seconds."""
    t = to_telemetry(readings, keep=("run_id", "fetched_at"))
    runs = readings.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    ages = t.where(F.col("ts").isNotNull()).withColumn("_age", seconds_between("fetched_at", "ts"))
    q = ages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("_age", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.join(runs, "run_id").select(
        "run_id", "fetched_at", "readings", F.col("_q")[0].alias("p50_age_s"), F.col("_q")[1].alias("p95_age_s")
    )


def hourly_range_quantiles_approx(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour: readings and approximate 10th, 50th and 90th range percentiles."""
    rows = t.where(F.col("ts").isNotNull() & F.col("range_m").isNotNull())
    q = rows.groupBy(hour_of("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("range_m", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("hour", "readings", F.col("_q")[0].alias("p10_m"), F.col("_q")[1].alias("p50_m"), F.col("_q")[2].alias("p90_m"))


# ---- Reference SQL (DuckDB) over the readings table ----

RUNS_SQL = """
SELECT run_id, fetched_at, row_number() OVER (ORDER BY fetched_at, run_id) AS pos
FROM (SELECT run_id, min(fetched_at) AT TIME ZONE 'UTC' AS fetched_at FROM readings GROUP BY 1) r
"""

FETCH_GAPS_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT a.run_id AS prev_run, b.run_id AS next_run, a.fetched_at AS prev_at, b.fetched_at AS next_at,
       CAST(floor((epoch_us(b.fetched_at) - epoch_us(a.fetched_at)) / 1e6) AS BIGINT) AS gap_seconds
FROM r a JOIN r b ON b.pos = a.pos + 1
WHERE (epoch_us(b.fetched_at) - epoch_us(a.fetched_at)) / 1e6 > 2400
"""

INFERRED_TRIPS_SQL = f"""
WITH r AS ({RUNS_SQL}),
l AS (SELECT DISTINCT bike_id, run_id FROM readings WHERE bike_id IS NOT NULL),
s AS (
  SELECT l.bike_id, lag(l.run_id) OVER w AS from_run, l.run_id AS to_run,
         lag(r.fetched_at) OVER w AS start_at, r.fetched_at AS end_at,
         r.pos - lag(r.pos) OVER w - 1 AS missed_runs
  FROM l JOIN r USING (run_id)
  WINDOW w AS (PARTITION BY l.bike_id ORDER BY r.pos))
SELECT * FROM s WHERE missed_runs > 0
"""

TRIPS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', start_at) AS hour, count(*) AS trips, count(DISTINCT bike_id) AS bikes
FROM ({INFERRED_TRIPS_SQL}) t GROUP BY 1
"""

BIKE_UTILISATION_SQL = f"""
WITH r AS ({RUNS_SQL}),
l AS (SELECT DISTINCT bike_id, run_id FROM readings WHERE bike_id IS NOT NULL)
SELECT bike_id, max(pos) - min(pos) + 1 AS span_runs, count(*) AS listed_runs,
       (max(pos) - min(pos) + 1 - count(*)) / (max(pos) - min(pos) + 1) AS away_share
FROM l JOIN r USING (run_id) GROUP BY 1
"""

FLEET_AVAILABILITY_SERIES_SQL = """
SELECT run_id, min(fetched_at) AT TIME ZONE 'UTC' AS fetched_at,
       count(DISTINCT bike_id) AS listed,
       count(DISTINCT bike_id) FILTER (WHERE is_reserved) AS reserved,
       count(DISTINCT bike_id) FILTER (WHERE is_disabled) AS disabled,
       count(DISTINCT bike_id) FILTER (WHERE NOT is_reserved AND NOT is_disabled) AS available
FROM readings GROUP BY 1
"""

STATION_OCCUPANCY_SERIES_SQL = """
WITH r AS (SELECT run_id, min(fetched_at) AT TIME ZONE 'UTC' AS fetched_at FROM readings GROUP BY 1)
SELECT s.run_id, r.fetched_at, s.station_id, s.bikes
FROM (SELECT run_id, station_id, count(DISTINCT bike_id) AS bikes
      FROM readings WHERE station_id IS NOT NULL GROUP BY 1, 2) s JOIN r USING (run_id)
"""

REPEATED_RUNS_REPORT_SQL = """
SELECT run_id, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated
FROM (SELECT run_id, count(*) AS c FROM readings
      GROUP BY run_id, fetched_at, bike_id, last_updated_dt, current_range_meters, coordinates,
               station_id, vehicle_type_id, is_reserved, is_disabled, current_fuel_percent) g
GROUP BY 1 HAVING max(c) > 1
"""
