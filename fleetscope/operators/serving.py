"""Serving views: ranked top-k tables and ordered feeds, as a dashboard shows them.

Rankings break ties by key ascending with NULL first, so results do not depend on
partitioning. Top-k uses ``orderBy().limit(k)``, which Spark plans as a per-partition top-k
followed by a merge of k rows per partition; full feeds number their rows with a distributed
sort rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import in_service_area
from fleetscope.operators.battery import (
    DEPLETION_ETA_SQL,
    DISCHARGE_EVENTS_SQL,
    GHOST_BIKES_SQL,
    LOW_RANGE_ALERTS_SQL,
    discharge_rates,
    low_range_limit,
)
from fleetscope.operators.cells import HEX_DEMAND_PLANAR_SQL
from fleetscope.operators.runs import RUNS_SQL, STATION_OCCUPANCY_SERIES_SQL, with_global_position
from fleetscope.operators.scalars import with_one_row
from fleetscope.operators.series import BIKE_ORDER_SQL, LATEST_PER_BIKE_SQL, bike_order_key
from fleetscope.operators.states import metres_sql
from fleetscope.operators.stations import STATION_CHURN_PCT_SQL, STATION_CROWDING_SQL, STATION_OCCUPANCY_LATEST_SQL
from fleetscope.operators.telemetry import TO_TELEMETRY_SQL, VALID_POINT_SQL

DEFAULT_K = 15


def rank_top(df: DataFrame, order: list[Column], k: int, columns: list[str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in a ``name`` column.

    The limited frame holds at most ``k`` rows, so numbering them in one window is bounded.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *columns)


def top_crowded_stations(crowding: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k stations by readings; the NULL station competes like any other."""
    order = [F.col("bikes").desc(), F.col("station_id").asc_nulls_first()]
    return rank_top(crowding, order, k, ["station_id", "bikes"])


def top_full_stations(occupancy: DataFrame, stations: DataFrame | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Top k stations by share of docks filled by the vehicles currently there.

    Without ``stations`` the share is the column ``pct_full`` of ``occupancy``, if it has one.
    Falls back to the readings ranking when no station has a share.
    """
    if stations is not None:
        docks = stations.where(F.col("capacity") > 0).select("station_id", "capacity")
        with_pct = occupancy.drop("capacity").join(docks, "station_id", "left").withColumn(
            "pct_full", F.col("bikes") * F.lit(100.0) / F.col("capacity")
        )
    elif "pct_full" in occupancy.columns:
        with_pct = occupancy
    else:
        with_pct = occupancy.withColumn("pct_full", F.lit(None).cast("double"))
    any_pct = with_pct.agg(F.max(F.col("pct_full").isNotNull()).alias("_has_pct"))
    ranked = with_one_row(with_pct, any_pct)
    has = F.coalesce(F.col("_has_pct"), F.lit(False))
    order = [
        F.when(has, F.col("pct_full")).desc_nulls_last(),
        F.when(~has, F.col("bikes")).desc_nulls_last(),
        F.col("station_id").asc_nulls_first(),
    ]
    return rank_top(ranked, order, k, ["station_id", "bikes", "pct_full"])


def top_stored_crowding(crowding: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k stations of a stored crowding table by the percent full it carries, stations without
    one last. A table without the column is ranked by vehicles."""
    if "pct_full" in crowding.columns:
        first = F.col("pct_full").desc_nulls_last()
    else:
        crowding, first = crowding.withColumn("pct_full", F.lit(None).cast("double")), F.col("bikes").desc()
    return rank_top(crowding, [first, F.col("station_id").asc()], k, ["station_id", "bikes", "pct_full"])


def top_churn_stations(churn_pct: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k stations by 24-hour churn percentage, NULL percentages last."""
    order = [F.col("churn_pct").desc_nulls_last(), F.col("station_id").asc_nulls_first()]
    return rank_top(churn_pct, order, k, churn_pct.columns)


def top_discharging_bikes(events: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k vehicles by metres of range used over the input's discharge events."""
    per_bike = events.groupBy("bike_id").agg(F.count(F.lit(1)).alias("events"), F.sum(-F.col("d_m")).alias("discharged_m"))
    order = [F.col("discharged_m").desc(), F.col("bike_id").asc_nulls_first()]
    return rank_top(per_bike, order, k, ["bike_id", "events", "discharged_m"])


def top_hex_cells(demand: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k flat-grid cells by readings; the NULL cell competes like any other."""
    order = [F.col("count").desc(), F.col("hex_q").asc_nulls_first(), F.col("hex_r").asc_nulls_first()]
    return rank_top(demand, order, k, ["hex_q", "hex_r", "count"])


def numbered_feed(df: DataFrame, order: list[Column], columns: list[str], name: str = "position") -> DataFrame:
    """Every row once, numbered 1, 2, ... in ``order`` by a distributed sort."""
    pos = with_global_position(df.select(*columns), order, name)
    return pos.select(F.col(name).cast("long").alias(name), *columns)


def alert_feed(alerts: DataFrame) -> DataFrame:
    """All low-range alerts, newest first; an empty input gives an empty feed."""
    order = [
        F.col("ts").desc_nulls_last(),
        F.col("bike_id").asc_nulls_first(),
        F.col("range_m").asc_nulls_first(),
        F.col("lon").asc_nulls_first(),
        F.col("lat").asc_nulls_first(),
        F.col("station_id").asc_nulls_first(),
    ]
    return numbered_feed(alerts, order, ["bike_id", "ts", "range_m", "lon", "lat", "station_id"])


def ghost_feed(ghosts: DataFrame) -> DataFrame:
    """All ghost vehicles, most recently seen first; a text ``ts`` is coerced to a time."""
    if dict(ghosts.dtypes).get("ts") == "string":
        ghosts = ghosts.withColumn("ts", F.try_to_timestamp("ts"))
    order = [F.col("ts").desc_nulls_last(), F.col("bike_id").asc_nulls_first()]
    return numbered_feed(ghosts, order, ["bike_id", "ts", "range_m", "lon", "lat", "station_id"])


def dispatch_queue(t: DataFrame, as_of, horizon_h: float = 24.0) -> DataFrame:
    """Vehicles to fetch for a battery swap, most urgent first, with where they were last seen.

    A vehicle is due if its range is below the low-range limit, or will be within ``horizon_h``
    hours at its recent discharge rate. Its position is its last good fix, which may be older than
    its last reading.
    """
    key, limit = bike_order_key().alias("k"), low_range_limit()
    bikes = t.where(F.col("bike_id").isNotNull()).groupBy("bike_id").agg(
        F.max(F.struct(key, "range_m", "station_id")).alias("last"),
        F.max(F.when(in_service_area(), F.struct(key, "lat", "lon"))).alias("fix"),
    )
    eta = F.when(F.col("last.range_m") < limit, 0.0).otherwise((F.col("last.range_m") - limit) / F.col("rate_m_per_h"))
    due = bikes.join(discharge_rates(t, as_of), "bike_id", "left").select(
        "bike_id", eta.alias("eta_hours"), "last.range_m", "fix.lat", "fix.lon", "last.station_id"
    ).where(F.col("eta_hours") <= horizon_h)
    return numbered_feed(due, [F.col("eta_hours"), F.col("range_m"), F.col("bike_id")], due.columns, "rank")


# ---- Reference SQL (DuckDB), k = 15 ----

DISPATCH_QUEUE_SQL = f"""
WITH f AS (
  SELECT bike_id, arg_max(lat, rn) AS lat, arg_max(lon, rn) AS lon
  FROM (SELECT *, row_number() OVER ({BIKE_ORDER_SQL}) AS rn FROM ({TO_TELEMETRY_SQL}) t) t
  WHERE {VALID_POINT_SQL} AND {metres_sql("lat", "lon", "53.3498", "-6.2603")} <= 50000 GROUP BY 1),
d AS (
  SELECT bike_id, 0.0::DOUBLE AS eta_hours, range_m FROM ({LATEST_PER_BIKE_SQL}) l WHERE bike_id IS NOT NULL AND range_m < 2250
  UNION ALL SELECT bike_id, eta_hours, range_m FROM ({DEPLETION_ETA_SQL}) e WHERE eta_hours <= 24)
SELECT row_number() OVER (ORDER BY d.eta_hours, d.range_m, d.bike_id) AS rank, d.bike_id, d.eta_hours, d.range_m,
       f.lat, f.lon, l.station_id
FROM d JOIN ({LATEST_PER_BIKE_SQL}) l ON l.bike_id = d.bike_id LEFT JOIN f ON f.bike_id = d.bike_id
"""

LATEST_SNAPSHOT_CROWDING_SQL = f"""
WITH c AS (
  SELECT o.station_id, o.bikes, o.bikes * 100.0 / s.capacity AS pct_full
  FROM ({STATION_OCCUPANCY_SERIES_SQL}) o
  LEFT JOIN stations s ON s.station_id = o.station_id AND s.capacity > 0
  WHERE o.run_id = (SELECT arg_max(run_id, pos) FROM ({RUNS_SQL}) r))
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pct_full DESC NULLS LAST, station_id) AS INTEGER) AS rank, station_id, bikes, pct_full FROM c) x
WHERE rank <= 15
"""

TOP_CROWDED_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bikes DESC, station_id ASC NULLS FIRST) AS INTEGER) AS rank, station_id, bikes
FROM ({STATION_CROWDING_SQL}) c
QUALIFY rank <= 15
"""

TOP_FULL_STATIONS_SQL = f"""
WITH p AS (
  SELECT o.station_id, o.bikes, o.bikes * 100.0 / s.capacity AS pct_full
  FROM ({STATION_OCCUPANCY_LATEST_SQL}) o
  LEFT JOIN (SELECT station_id, capacity FROM stations WHERE capacity > 0) s ON s.station_id = o.station_id),
h AS (SELECT bool_or(pct_full IS NOT NULL) AS has FROM p)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN has THEN pct_full END DESC NULLS LAST,
                                         CASE WHEN NOT has THEN bikes END DESC NULLS LAST,
                                         station_id ASC NULLS FIRST) AS INTEGER) AS rank,
       station_id, bikes, pct_full
FROM p, h
QUALIFY rank <= 15
"""

TOP_CHURN_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY churn_pct DESC NULLS LAST, station_id ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({STATION_CHURN_PCT_SQL}) c
QUALIFY rank <= 15
"""

TOP_DISCHARGING_BIKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY discharged_m DESC, bike_id ASC NULLS FIRST) AS INTEGER) AS rank,
       bike_id, events, discharged_m
FROM (SELECT bike_id, count(*) AS events, sum(-d_m) AS discharged_m FROM ({DISCHARGE_EVENTS_SQL}) e GROUP BY 1) b
QUALIFY rank <= 15
"""

TOP_HEX_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, hex_q ASC NULLS FIRST, hex_r ASC NULLS FIRST) AS INTEGER) AS rank,
       hex_q, hex_r, count
FROM ({HEX_DEMAND_PLANAR_SQL}) d
QUALIFY rank <= 15
"""

ALERT_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, bike_id ASC NULLS FIRST, range_m ASC NULLS FIRST,
                          lon ASC NULLS FIRST, lat ASC NULLS FIRST, station_id ASC NULLS FIRST) AS position,
       bike_id, ts, range_m, lon, lat, station_id
FROM ({LOW_RANGE_ALERTS_SQL}) a
"""

GHOST_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, bike_id ASC NULLS FIRST) AS position,
       bike_id, ts, range_m, lon, lat, station_id
FROM ({GHOST_BIKES_SQL}) g
"""
