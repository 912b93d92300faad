"""Trips: where vehicles went while they were off the feed, and what may be published about them.

A vehicle that leaves the feed and comes back in a later snapshot was ridden in between. The trip
ledger gives each such trip the vehicle's whole reading before and after it. Per snapshot and vehicle
one reading counts, the last in bike order, found by an aggregate; a vehicle is then followed through
the snapshots that list it, which are as many as there were fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import great_circle_m, valid_point, with_planar_hex
from fleetscope.operators.cells import DEFAULT_RESOLUTION, planar_cell_sql
from fleetscope.operators.runs import INFERRED_TRIPS_SQL, RUNS_SQL, snapshot_times
from fleetscope.operators.series import LATEST_ORDER_SQL, bike_order_key, reading_of
from fleetscope.operators.telemetry import TELEMETRY_SQL, to_telemetry
from fleetscope.session import new_work_dir

AREA_RESOLUTION = 7
MIN_BIKES = 5


def last_listing(readings: DataFrame) -> DataFrame:
    """One telemetry row per vehicle and snapshot that lists it: its last there in bike order.

    A vehicle's rows are brought together once, which also serves windows over its listings.
    """
    t = to_telemetry(readings.where(F.col("bike_id").isNotNull()), keep=("run_id",)).repartition("bike_id")
    best = t.groupBy("bike_id", "run_id").agg(F.max(bike_order_key()).alias("_last"))
    return best.select("bike_id", "run_id", F.struct(*reading_of("_last")).alias("r"))


def _distance(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    both = valid_point(from_lat, from_lon) & valid_point(to_lat, to_lon)
    return F.when(both, great_circle_m(from_lat, from_lon, to_lat, to_lon))


def trip_ledger(readings: DataFrame) -> DataFrame:
    """Every inferred trip with its start and end reading, distance and battery range used.

    ``distance_m`` is the straight line between both points, NULL if one of them is invalid.
    ``range_used_m`` is negative if the battery was changed on the way.
    """
    listed = last_listing(readings).join(snapshot_times(readings), "run_id")
    series = Window.partitionBy("bike_id").orderBy("position")
    here = F.struct("run_id", "fetched_at", "position", "r")
    moves = listed.select("bike_id", here.alias("b"), F.lag(here).over(series).alias("a")).where("b.position > a.position + 1")
    trips = moves.select(
        "bike_id",
        F.col("a.run_id").alias("from_run"), F.col("b.run_id").alias("to_run"),
        F.col("a.fetched_at").alias("start_at"), F.col("b.fetched_at").alias("end_at"),
        *[F.col(f"{side}.r.{c}").alias(f"{name}_{c.removesuffix('_id')}") for side, name in (("a", "from"), ("b", "to")) for c in ("station_id", "lat", "lon")],
        (F.col("a.r.range_m") - F.col("b.r.range_m")).alias("range_used_m"),
    )
    distance = _distance("from_lat", "from_lon", "to_lat", "to_lon")
    return trips.select(*[c for c in trips.columns if c != "range_used_m"], distance.alias("distance_m"), "range_used_m")


def od_release(trips: DataFrame, min_bikes: int = MIN_BIKES, resolution: int = AREA_RESOLUTION) -> DataFrame:
    """Trips between areas of a :func:`trip_ledger`, fit for publication.

    Journeys made by fewer than ``min_bikes`` vehicles, and those without two valid points, are
    merged into one row without areas, so that no single rider's journey shows. Trips are first
    counted per journey and vehicle, so a busy journey costs one row for each of its vehicles. These
    counts are stored, since the trips behind them would otherwise be found again for each use.
    """
    cells = with_planar_hex(trips, "from_lat", "from_lon", resolution).withColumnsRenamed({"hex_q": "from_q", "hex_r": "from_r"})
    cells = with_planar_hex(cells, "to_lat", "to_lon", resolution).withColumnsRenamed({"hex_q": "to_q", "hex_r": "to_r"})
    journey = ["from_q", "from_r", "to_q", "to_r"]
    stored = new_work_dir(trips.sparkSession, "journeys")
    cells.groupBy(*journey, "bike_id").agg(F.count("*").alias("trips")).write.parquet(stored)
    per_bike = trips.sparkSession.read.parquet(stored)
    sizes = per_bike.groupBy(*journey).agg(F.sum("trips").alias("trips"), F.count("*").alias("bikes"))
    shown = F.col("from_q").isNotNull() & F.col("to_q").isNotNull() & (F.col("bikes") >= min_bikes)
    released = sizes.where(shown)
    # A vehicle may have made several of the merged journeys, so those are counted by vehicle anew.
    rare = per_bike.join(released.select(*journey), journey, "left_anti").groupBy("bike_id").agg(F.sum("trips").alias("trips"))
    merged = rare.agg(F.sum("trips").alias("trips"), F.count("*").alias("bikes")).where("bikes > 0")
    return released.select(*journey, "trips", "bikes").unionByName(merged, allowMissingColumns=True)


def area_turnover(readings: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """How soon vehicles parked in an area are ridden again.

    The snapshots that list a vehicle without a break are one stay, in the cell where the vehicle
    stood at its start. A ride ends every stay but the last one. Many readings in a cell show supply;
    many rides for each day that a vehicle stands there show demand.
    """
    listed = last_listing(readings).join(snapshot_times(readings), "run_id")
    series, whole = Window.partitionBy("bike_id").orderBy("position"), Window.partitionBy("bike_id")
    rows = listed.select(
        "bike_id", "position", "fetched_at", "r.lat", "r.lon",
        F.lag(F.struct("position", "fetched_at")).over(series).alias("before"),
        F.max("fetched_at").over(whole).alias("last_at"),
    )
    starts = rows.where(F.col("before").isNull() | (F.col("position") > F.col("before.position") + 1))
    stays = starts.withColumn("left_at", F.lead("before.fetched_at").over(series))
    parked = F.unix_micros(F.coalesce("left_at", "last_at")) - F.unix_micros("fetched_at")
    cells = with_planar_hex(stays.withColumn("parked", parked), "lat", "lon", resolution).groupBy("hex_q", "hex_r").agg(
        F.count("*").alias("stays"), F.count("left_at").alias("rides"), (F.sum("parked") / F.lit(3.6e9)).alias("parked_hours")
    )
    per_day = F.when(F.col("parked_hours") > 0, F.col("rides") * F.lit(24.0) / F.col("parked_hours"))
    return cells.withColumn("rides_per_bike_day", per_day)


# ---- Reference SQL (DuckDB) over the readings table ----

TRIP_LEDGER_SQL = f"""
WITH l AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER ({LATEST_ORDER_SQL.replace("PARTITION BY bike_id", "PARTITION BY bike_id, run_id")}) AS rn
    FROM ({TELEMETRY_SQL}) t) x
  WHERE rn = 1),
p AS (
  SELECT i.bike_id, i.from_run, i.to_run, i.start_at, i.end_at,
         a.station_id AS from_station, a.lat AS from_lat, a.lon AS from_lon,
         b.station_id AS to_station, b.lat AS to_lat, b.lon AS to_lon,
         a.range_m - b.range_m AS range_used_m
  FROM ({INFERRED_TRIPS_SQL}) i
  JOIN l a ON a.bike_id = i.bike_id AND a.run_id = i.from_run
  JOIN l b ON b.bike_id = i.bike_id AND b.run_id = i.to_run)
SELECT bike_id, from_run, to_run, start_at, end_at, from_station, from_lat, from_lon, to_station, to_lat, to_lon,
       CASE WHEN from_lat BETWEEN -90 AND 90 AND to_lat BETWEEN -90 AND 90
             AND from_lon BETWEEN -180 AND 180 AND to_lon BETWEEN -180 AND 180
            THEN 2 * 6371008.8 * asin(sqrt(least(1.0,
                 pow(sin((radians(to_lat) - radians(from_lat)) / 2), 2)
                 + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - from_lon) / 2), 2)))) END AS distance_m,
       range_used_m
FROM p
"""

OD_RELEASE_SQL = f"""
WITH t AS ({TRIP_LEDGER_SQL}),
a AS (SELECT *, hex_q AS from_q, hex_r AS from_r
      FROM ({planar_cell_sql("SELECT bike_id, from_run, to_lat, to_lon, from_lat AS lat, from_lon AS lon FROM t", AREA_RESOLUTION)}) x),
b AS (SELECT bike_id, from_run, from_q, from_r, hex_q AS to_q, hex_r AS to_r
      FROM ({planar_cell_sql("SELECT bike_id, from_run, from_q, from_r, to_lat AS lat, to_lon AS lon FROM a", AREA_RESOLUTION)}) x),
g AS (SELECT *, CASE WHEN from_q IS NOT NULL AND to_q IS NOT NULL THEN n END AS shown
      FROM (SELECT b.*, s.n FROM b JOIN (SELECT from_q, from_r, to_q, to_r, count(DISTINCT bike_id) AS n FROM b GROUP BY ALL) s
            ON s.from_q IS NOT DISTINCT FROM b.from_q AND s.from_r IS NOT DISTINCT FROM b.from_r
           AND s.to_q IS NOT DISTINCT FROM b.to_q AND s.to_r IS NOT DISTINCT FROM b.to_r) x)
SELECT CASE WHEN shown >= 5 THEN from_q END AS from_q, CASE WHEN shown >= 5 THEN from_r END AS from_r,
       CASE WHEN shown >= 5 THEN to_q END AS to_q, CASE WHEN shown >= 5 THEN to_r END AS to_r,
       count(*) AS trips, count(DISTINCT bike_id) AS bikes
FROM g GROUP BY 1, 2, 3, 4
"""

_STAYS_SQL = f"""
SELECT l.bike_id, l.lat, l.lon, r.fetched_at, r.pos, i.to_run IS NOT NULL AS arrived,
       sum(CASE WHEN i.to_run IS NULL THEN 0 ELSE 1 END) OVER (PARTITION BY l.bike_id ORDER BY r.pos) AS stay
FROM (SELECT t.*, row_number() OVER ({LATEST_ORDER_SQL.replace("PARTITION BY bike_id", "PARTITION BY bike_id, run_id")}) AS rn
      FROM ({TELEMETRY_SQL}) t WHERE bike_id IS NOT NULL) l
JOIN ({RUNS_SQL}) r ON r.run_id = l.run_id
LEFT JOIN ({INFERRED_TRIPS_SQL}) i ON i.bike_id = l.bike_id AND i.to_run = l.run_id
WHERE l.rn = 1
"""

AREA_TURNOVER_SQL = f"""
WITH s AS (SELECT bike_id, stay, arg_min({{'lat': lat, 'lon': lon}}, pos) AS p, epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS parked,
                  stay < max(stay) OVER (PARTITION BY bike_id) AS ridden
           FROM ({_STAYS_SQL}) x GROUP BY bike_id, stay),
c AS ({planar_cell_sql("SELECT p.lat AS lat, p.lon AS lon, parked, ridden FROM s")})
SELECT hex_q, hex_r, count(*) AS stays, count(*) FILTER (WHERE ridden) AS rides, sum(parked) / 3.6e9 AS parked_hours,
       CASE WHEN sum(parked) > 0 THEN count(*) FILTER (WHERE ridden) * 24 / (sum(parked) / 3.6e9) END AS rides_per_bike_day
FROM c GROUP BY 1, 2
"""
