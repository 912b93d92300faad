"""Docking stations against their capacity: service levels in the past, needs in the next hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import seconds_interval, timestamp_literal
from fleetscope.operators.scalars import with_one_row
from fleetscope.operators.series import BIKE_ORDER_SQL, with_previous
from fleetscope.operators.stations import STATION_FILL_STATUS_SQL, STATION_VISITS_SQL, station_fill_status
from fleetscope.operators.telemetry import TO_TELEMETRY_SQL
from fleetscope.sources.tables import TELEMETRY_COLUMNS


def station_service_levels(visits: DataFrame, stations: DataFrame, start, end, step_s: int = 3600) -> DataFrame:
    """Hours that each docking station stood empty and full within ``[start, end)``, and its peak.

    A station holds a vehicle from a visit's first to its last reading. Arrivals and departures are
    summed per moment; running counts within a step of time, and over the steps, give the level at
    each. Every step begins with a moment of its own, so levels never reach into the next step and
    a busy station is spread over tasks. A station without visits was empty throughout.
    """
    start, end = timestamp_literal(start), timestamp_literal(end)
    width = seconds_interval(step_s)
    docks = stations.where(F.col("capacity") > 0).select("station_id", "capacity")
    held = visits.where((F.col("first_ts") < F.col("last_ts")) & (F.col("last_ts") > start) & (F.col("first_ts") < end))
    held = held.join(docks.select("station_id"), "station_id")
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).cast("long").alias("by"))
    events = held.select("station_id", F.inline(F.array(change(F.greatest("first_ts", start), 1), change(F.col("last_ts"), -1)))).where(F.col("at") < end)
    # The first moment of every step, with no change of its own.
    steps = docks.select("station_id", F.explode(F.sequence(start, end, width)).alias("at")).where(F.col("at") < end).withColumn("by", F.lit(0).cast("long"))
    number = F.floor((F.unix_micros("at") - F.unix_micros(start)) / F.lit(step_s * 1_000_000))
    moments = events.unionByName(steps).groupBy("station_id", number.alias("step"), "at").agg(F.sum("by").alias("by"))

    totals = moments.groupBy("station_id", "step").agg(F.sum("by").alias("total"))
    before = Window.partitionBy("station_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("station_id", "step", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("held"))
    inside = Window.partitionBy("station_id", "step").orderBy("at")
    step_end = F.least(F.unix_micros(start) + (F.col("step") + 1) * F.lit(step_s * 1_000_000), F.unix_micros(end))
    levels = moments.select(
        "station_id", "step",
        F.sum("by").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        (F.coalesce(F.unix_micros(F.lead("at").over(inside)), step_end) - F.unix_micros("at")).alias("micros"),
    ).join(offsets, ["station_id", "step"]).withColumn("level", F.col("level") + F.col("held"))
    hours = lambda when: F.coalesce(F.sum(F.when(when, F.col("micros"))), F.lit(0)) / F.lit(3.6e9)
    # The same count of vehicles again and again: one row per station, step and level.
    spent = levels.groupBy("station_id", "step", "level").agg(F.sum("micros").alias("micros"))
    return spent.join(docks, "station_id").groupBy("station_id", "capacity").agg(
        hours(F.col("level") == 0).alias("empty_hours"),
        hours(F.col("level") >= F.col("capacity")).alias("full_hours"),
        F.max("level").alias("peak_bikes"),
    )


def station_moves(t: DataFrame) -> DataFrame:
    """Every move of a vehicle between different stations: when it left one and reached the other."""
    docked = t.where(F.col("bike_id").isNotNull() & F.col("ts").isNotNull() & F.col("station_id").isNotNull())
    moves = with_previous(docked.select(*TELEMETRY_COLUMNS), {"from_station": "station_id", "left_at": "ts"})
    return moves.where(F.col("from_station") != F.col("station_id")).select(
        "bike_id", "from_station", "left_at", F.col("station_id").alias("to_station"), F.col("ts").alias("reached_at")
    )


def station_rebalancing_needs(readings: DataFrame, t: DataFrame, stations: DataFrame, as_of, horizon: int = 6) -> DataFrame:
    """Stations expected to be empty or full within ``horizon`` hours, and how many vehicles to
    bring or take so that they are neither.

    A station's level after ``n`` hours is its present one plus its usual gain over those hours of
    the day: arrivals less departures at these hours, per day of the history. ``as_of`` is a full
    hour. Levels are kept multiplied by the number of days, so everything is compared in whole
    numbers.
    """
    first_hour = F.hour(timestamp_literal(as_of))
    side = lambda station, at, by: F.struct(F.col(station).alias("station_id"), F.pmod(F.hour(at) - first_hour, F.lit(24)).alias("ahead"), F.lit(by).alias("by"))
    gains = station_moves(t).select(F.inline(F.array(side("from_station", "left_at", -1), side("to_station", "reached_at", 1))))
    gains = gains.where(F.col("ahead") < horizon).groupBy("station_id").agg(*[F.sum(F.when(F.col("ahead") < n, F.col("by")).otherwise(0)).alias(f"_{n}") for n in range(1, horizon + 1)])
    days = readings.select(F.to_date("fetched_at").alias("day")).distinct().agg(F.count("*").alias("days"))
    now = with_one_row(station_fill_status(t, stations).join(gains, "station_id", "left"), days)
    levels = F.array(*[F.col("bikes") * F.col("days") + F.coalesce(f"_{n}", F.lit(0)) for n in range(1, horizon + 1)])
    full = F.col("capacity") * F.col("days")
    needs = now.withColumns({"levels": levels, "full": full}).withColumn(
        "hours", F.array_position(F.transform("levels", lambda x: (x <= 0) | (x >= F.col("full"))), True).cast("int")
    ).where("hours > 0")
    empty = F.element_at("levels", F.col("hours")) <= 0
    beyond = F.when(empty, -F.array_min("levels")).otherwise(F.array_max("levels") - F.col("full"))
    return needs.select(
        "station_id", "capacity", "bikes", "hours",
        F.when(empty, "empty").otherwise("full").alias("status"),
        (F.call_function("div", beyond, F.col("days")) + 1).alias("vehicles"),
    )


# ---- Reference SQL (DuckDB) over the readings and stations tables ----

# Levels change only at a visit's ends, so it is enough to count the visits at each such moment.
STATION_SERVICE_LEVELS_SQL = f"""
WITH p AS (SELECT TIMESTAMP '2026-02-02 00:00:00' AS s, TIMESTAMP '2026-02-16 00:00:00' AS e),
v AS (SELECT station_id, greatest(first_ts, s) AS a, least(last_ts, e) AS b FROM ({STATION_VISITS_SQL}) v, p
      WHERE first_ts < last_ts AND last_ts > s AND first_ts < e),
d AS (SELECT station_id, capacity FROM stations WHERE capacity > 0),
m AS (SELECT station_id, s AS moment FROM d, p UNION SELECT station_id, a FROM v UNION SELECT station_id, b FROM v, p WHERE b < e),
i AS (SELECT station_id, moment, coalesce(lead(moment) OVER (PARTITION BY station_id ORDER BY moment), e) AS until FROM m, p),
l AS (SELECT i.station_id, i.moment, i.until, count(v.a) AS held
      FROM i LEFT JOIN v ON v.station_id = i.station_id AND v.a <= i.moment AND i.moment < v.b GROUP BY 1, 2, 3)
SELECT d.station_id, d.capacity,
       coalesce(sum(epoch_us(until) - epoch_us(moment)) FILTER (WHERE held = 0), 0) / 3.6e9 AS empty_hours,
       coalesce(sum(epoch_us(until) - epoch_us(moment)) FILTER (WHERE held >= d.capacity), 0) / 3.6e9 AS full_hours,
       max(held) AS peak_bikes
FROM d JOIN l ON l.station_id = d.station_id GROUP BY 1, 2
"""

STATION_REBALANCING_NEEDS_SQL = f"""
WITH m AS (
  SELECT lag(station_id) OVER w AS a, lag(ts) OVER w AS left_at, station_id AS b, ts AS reached_at
  FROM ({TO_TELEMETRY_SQL}) t WHERE bike_id IS NOT NULL AND ts IS NOT NULL AND station_id IS NOT NULL
  WINDOW w AS ({BIKE_ORDER_SQL})),
g AS (SELECT a AS station_id, hour(left_at) AS h, -1 AS gain FROM m WHERE a <> b
      UNION ALL SELECT b, hour(reached_at), 1 FROM m WHERE a <> b),
d AS (SELECT count(DISTINCT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS days FROM readings),
x AS (SELECT f.station_id, f.capacity, f.bikes, n.n, d.days,
             f.bikes * d.days + coalesce((SELECT sum(gain) FROM g WHERE g.station_id = f.station_id AND g.h < n.n), 0) AS level
      FROM ({STATION_FILL_STATUS_SQL}) f, range(1, 7) n(n), d),
y AS (SELECT station_id, any_value(capacity) AS capacity, any_value(bikes) AS bikes, any_value(days) AS days,
             min(n) FILTER (WHERE level <= 0 OR level >= capacity * days) AS hours,
             arg_min(level, n) FILTER (WHERE level <= 0 OR level >= capacity * days) AS first_level,
             min(level) AS low, max(level) AS high
      FROM x GROUP BY 1)
SELECT station_id, capacity, bikes, CAST(hours AS INTEGER) AS hours,
       CASE WHEN first_level <= 0 THEN 'empty' ELSE 'full' END AS status,
       CAST(CASE WHEN first_level <= 0 THEN -low // days ELSE (high - capacity * days) // days END + 1 AS BIGINT) AS vehicles
FROM y WHERE hours IS NOT NULL
"""
