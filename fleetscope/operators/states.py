"""Vehicle states over time: periods of unchanged state, and vehicles that have stopped moving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import AREA_M, great_circle_m, in_service_area
from fleetscope.functions.time import seconds_between, timestamp_literal
from fleetscope.operators.runs import RUNS_SQL, snapshot_times
from fleetscope.operators.series import BIKE_ORDER_SQL, CHUNK, bike_order_key, chunk_of
from fleetscope.operators.telemetry import TO_TELEMETRY_SQL, VALID_POINT_SQL

STATE = ("station_id", "is_reserved", "is_disabled")


def vehicle_state_history(readings: DataFrame) -> DataFrame:
    """Periods in which a vehicle's station and flags did not change, one row each.

    ``valid_from`` is the time of the first snapshot with the state, ``valid_to`` that of the next
    state (NULL while it lasts) and ``snapshots`` how many snapshots showed it. A vehicle missing
    from the feed keeps its state. If a snapshot lists a vehicle more than once, the greatest state
    counts. :func:`state_at` looks up any moment.
    """
    listed = readings.where(F.col("bike_id").isNotNull()).groupBy("bike_id", "run_id").agg(F.max(F.struct(*STATE)).alias("state"))
    series = Window.partitionBy("bike_id").orderBy("position")
    whole = Window.partitionBy("bike_id")
    rows = listed.join(snapshot_times(readings), "run_id").select(
        "*",
        F.lag("state").over(series).alias("_before"),
        F.row_number().over(series).alias("_n"),
        F.count("*").over(whole).alias("_all"),
    )
    # A period goes on to the row before the next one's first.
    starts = rows.where(~F.col("state").eqNullSafe(F.col("_before")))
    return starts.select(
        "bike_id",
        F.col("run_id").alias("from_run"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(series).alias("valid_to"),
        *[F.col(f"state.{c}").alias(c) for c in STATE],
        (F.coalesce(F.lead("_n").over(series), F.col("_all") + 1) - F.col("_n")).cast("long").alias("snapshots"),
    )


def state_at(history: DataFrame, at) -> DataFrame:
    """The periods of a :func:`vehicle_state_history` that held at a moment: one row per vehicle
    listed by then."""
    at = timestamp_literal(at)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def idle_vehicles(t: DataFrame, as_of, radius_m: float = 100.0, min_idle_h: float = 24.0, area_m: float = AREA_M) -> DataFrame:
    """Vehicles that have stayed within ``radius_m`` of their last position for ``min_idle_h`` hours.

    ``idle_since`` is the first reading after which the vehicle was never farther away; silence does
    not end a stay. Points farther than ``area_m`` from the grid's origin are bad fixes and are left
    out, like invalid ones. A vehicle's readings are handled an hour at a time, each hour telling
    whether the vehicle was away in it and since when it was not, so a vehicle with very many
    readings is spread over tasks.
    """
    good = t.where(F.col("bike_id").isNotNull() & F.col("ts").isNotNull() & in_service_area("lat", "lon", area_m))
    rows = good.select("bike_id", chunk_of("ts").alias(CHUNK), "ts", "lat", "lon", bike_order_key().alias("_k"))

    ends = rows.groupBy("bike_id", CHUNK).agg(F.max(F.struct("_k", "ts", "lat", "lon")).alias("_end"))
    last = ends.select("bike_id", CHUNK, F.max("_end").over(Window.partitionBy("bike_id")).alias("last"))
    away = great_circle_m("lat", "lon", "last.lat", "last.lon") > radius_m
    to_end = Window.partitionBy("bike_id", CHUNK).orderBy(F.desc("_k")).rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.join(last, ["bike_id", CHUNK]).withColumn("_away", away).withColumn("_later", F.max("_away").over(to_end))
    hours = seen.groupBy("bike_id", CHUNK).agg(
        F.max("_away").alias("_away"), F.min(F.when(~F.col("_later"), F.col("ts"))).alias("_since"), F.first("last").alias("last")
    )
    last_away = F.max(F.when(F.col("_away"), F.col(CHUNK))).over(Window.partitionBy("bike_id"))
    stay = hours.withColumn("_last_away", last_away).where(F.col("_last_away").isNull() | (F.col(CHUNK) >= F.col("_last_away")))
    idle = stay.groupBy("bike_id").agg(F.first("last").alias("last"), F.min("_since").alias("idle_since"))
    hours_idle = seconds_between(timestamp_literal(as_of), "idle_since") / F.lit(3600.0)
    return idle.select("bike_id", "last.lat", "last.lon", "idle_since", F.col("last.ts").alias("last_ts"), hours_idle.alias("idle_hours")).where(F.col("idle_hours") >= min_idle_h)


# ---- Reference SQL (DuckDB) over the readings table ----

VEHICLE_STATE_HISTORY_SQL = f"""
WITH r AS ({RUNS_SQL}),
l AS (
  SELECT bike_id, run_id, station_id, is_reserved, is_disabled FROM (
    SELECT *, row_number() OVER (PARTITION BY bike_id, run_id
             ORDER BY station_id DESC NULLS LAST, is_reserved DESC NULLS LAST, is_disabled DESC NULLS LAST) AS rn
    FROM readings WHERE bike_id IS NOT NULL) x
  WHERE rn = 1),
s AS (
  SELECT l.*, r.fetched_at, r.pos,
         CASE WHEN row_number() OVER w = 1 OR l.station_id IS DISTINCT FROM lag(l.station_id) OVER w
                OR l.is_reserved IS DISTINCT FROM lag(l.is_reserved) OVER w
                OR l.is_disabled IS DISTINCT FROM lag(l.is_disabled) OVER w THEN 1 ELSE 0 END AS starts
  FROM l JOIN r USING (run_id) WINDOW w AS (PARTITION BY l.bike_id ORDER BY r.pos)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY bike_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS period FROM s),
g AS (SELECT bike_id, period, arg_min(run_id, pos) AS from_run, arg_min(fetched_at, pos) AS valid_from,
             min(station_id) AS station_id, bool_and(is_reserved) AS is_reserved, bool_and(is_disabled) AS is_disabled,
             count(*) AS snapshots
      FROM p GROUP BY 1, 2)
SELECT bike_id, from_run, valid_from, lead(valid_from) OVER (PARTITION BY bike_id ORDER BY period) AS valid_to,
       station_id, is_reserved, is_disabled, snapshots
FROM g
"""


def metres_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
         + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


IDLE_VEHICLES_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER ({BIKE_ORDER_SQL}) AS rn FROM ({TO_TELEMETRY_SQL}) t
  WHERE bike_id IS NOT NULL AND ts IS NOT NULL AND {VALID_POINT_SQL}
    AND {metres_sql("lat", "lon", "53.3498", "-6.2603")} <= 50000),
l AS (SELECT bike_id, arg_max(lat, rn) AS lat, arg_max(lon, rn) AS lon, arg_max(ts, rn) AS last_ts FROM t GROUP BY 1),
d AS (SELECT t.bike_id, max(CASE WHEN {metres_sql("t.lat", "t.lon", "l.lat", "l.lon")} > 100 THEN rn ELSE 0 END) AS away
      FROM t JOIN l USING (bike_id) GROUP BY 1),
i AS (SELECT t.bike_id, min(ts) AS idle_since FROM t JOIN d USING (bike_id) WHERE rn > away GROUP BY 1)
SELECT bike_id, lat, lon, idle_since, last_ts,
       (epoch_us(TIMESTAMP '2026-02-16 00:00:00') - epoch_us(idle_since)) / 3.6e9 AS idle_hours
FROM l JOIN i USING (bike_id)
WHERE (epoch_us(TIMESTAMP '2026-02-16 00:00:00') - epoch_us(idle_since)) / 3.6e9 >= 24
"""
