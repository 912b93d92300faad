"""Docking-station analyses: crowding, 24-hour activity and churn, occupancy, visits, flows.

Station ids are compared exactly: a NULL station is one group, the empty string another, and
case or space variants are separate stations. Distinct-vehicle counts aggregate in two levels
— first per (station, vehicle), then per station — so every level combines on the map side
and even a hub station holding a large share of all readings shuffles only one row per
(station, vehicle) and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.time import seconds_interval, timestamp_literal
from fleetscope.operators.battery import LOOKBACK_S, trailing_window
from fleetscope.operators.series import (
    BIKE_ORDER_SQL,
    LATEST_PER_BIKE_SQL,
    CHUNK,
    POS,
    fill_forward,
    latest_per_bike,
    with_previous,
)
from fleetscope.operators.telemetry import TO_TELEMETRY_SQL
from fleetscope.sources.tables import TELEMETRY_COLUMNS


def station_crowding(t: DataFrame) -> DataFrame:
    """Readings per station over the whole input (``bikes`` counts readings, not vehicles)."""
    return t.groupBy("station_id").agg(F.count(F.lit(1)).alias("bikes"))


def _per_station_bike(t: DataFrame, *extra) -> DataFrame:
    return t.groupBy("station_id", "bike_id").agg(F.count(F.lit(1)).alias("_rows"), *extra)


def station_activity(t: DataFrame, as_of, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Per station in the trailing window: exact distinct vehicles and readings."""
    pairs = _per_station_bike(trailing_window(t, as_of, lookback_s))
    return pairs.groupBy("station_id").agg(
        F.count("bike_id").alias("distinct_bikes_24h"), F.sum("_rows").alias("events_24h")
    )


def station_activity_approx(t: DataFrame, as_of, lookback_s: int = LOOKBACK_S, rsd: float = 0.01) -> DataFrame:
    """As :func:`station_activity`, with a HyperLogLog++ estimate of distinct vehicles.

    One aggregation and one small shuffle: each partition sends a fixed-size sketch per
    station. At ``rsd=0.01`` small counts come out exact and large ones within a few percent.
    """
    return trailing_window(t, as_of, lookback_s).groupBy("station_id").agg(
        F.approx_count_distinct("bike_id", rsd).alias("distinct_bikes_24h"),
        F.count(F.lit(1)).alias("events_24h"),
    )


def station_churn(t: DataFrame, as_of, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Recently active stations: distinct vehicles in the window against all their readings.

    One scan replaces the join of the recent-activity and all-time counts: both group the
    same input by station, so conditional aggregates give both at once. The NULL station
    never matches a count, so its ``current_bikes`` and ``churn_rate`` are NULL.
    """
    cutoff = timestamp_literal(as_of) - seconds_interval(lookback_s)
    recent = F.col("ts") >= cutoff
    pairs = _per_station_bike(t, F.count(F.when(recent, 1)).alias("_recent"))
    per_station = pairs.groupBy("station_id").agg(
        F.count(F.when((F.col("_recent") > 0) & F.col("bike_id").isNotNull(), 1)).alias("distinct_bikes_24h"),
        F.sum("_recent").alias("events_24h"),
        F.sum("_rows").alias("_all"),
    )
    current = F.when(F.col("station_id").isNotNull(), F.col("_all"))
    return (
        per_station.where(F.col("events_24h") > 0)
        .withColumn("current_bikes", current)
        .select(
            "station_id",
            "distinct_bikes_24h",
            "events_24h",
            "current_bikes",
            (F.col("distinct_bikes_24h").cast("double") / F.col("current_bikes")).alias("churn_rate"),
        )
    )


def with_churn_pct(churn: DataFrame) -> DataFrame:
    """Add ``churn_pct``; the rule is chosen from the table's columns, not per row."""
    cols = set(churn.columns)
    if "churn_rate" in cols:
        pct = F.col("churn_rate") * F.lit(100.0)
    elif {"distinct_bikes_24h", "current_bikes"} <= cols:
        pct = F.try_divide(F.col("distinct_bikes_24h").cast("double"), F.when(F.col("current_bikes") != 0, F.col("current_bikes"))) * F.lit(100.0)
    else:
        pct = F.lit(None).cast("double")
    return churn.withColumn("churn_pct", pct)


def station_occupancy_latest(t: DataFrame) -> DataFrame:
    """Vehicles whose latest reading is at each station; each vehicle counts once."""
    return latest_per_bike(t).groupBy("station_id").agg(F.count(F.lit(1)).alias("bikes"))


def station_fill_status(t: DataFrame, stations: DataFrame) -> DataFrame:
    """Docking stations with capacity: current vehicles, percent full and empty/full/ok."""
    occ = station_occupancy_latest(t).where(F.col("station_id").isNotNull())
    docks = stations.where(F.col("capacity") > 0).select("station_id", "name", "capacity")
    bikes = F.coalesce(F.col("bikes"), F.lit(0)).cast("long")
    joined = docks.join(occ, "station_id", "left").withColumn("bikes", bikes)
    return joined.select(
        "station_id",
        "name",
        "capacity",
        "bikes",
        (F.col("bikes") * F.lit(100.0) / F.col("capacity")).alias("pct_full"),
        F.when(F.col("bikes") == 0, "empty").when(F.col("bikes") >= F.col("capacity"), "full").otherwise("ok").alias("status"),
    )


def station_visits(t: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Each uninterrupted stay of a vehicle at one station, in bike order.

    A visit is a maximal run of consecutive readings at the same non-NULL station; any other
    or NULL station ends it. With ``keep_seq`` a ``visit_seq`` column (the position of the
    visit's first reading) is kept to order visits that share their times.
    """
    rows = t.where(F.col("bike_id").isNotNull() & F.col("ts").isNotNull()).select(*TELEMETRY_COLUMNS)
    prev = with_previous(rows, {"_prev_station": "station_id"}, keep_internal=True)
    is_start = F.col("station_id").isNotNull() & (
        (F.col("_prev_station").isNull()) | (F.col("_prev_station") != F.col("station_id"))
    )
    marked = prev.withColumn("_start", F.when(is_start, F.struct(F.col(CHUNK).alias("c"), F.col(POS).alias("p"))))
    filled = fill_forward(marked, "_start", "_visit").where(F.col("station_id").isNotNull())
    visits = filled.groupBy("bike_id", "_visit").agg(
        F.first("station_id").alias("station_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
    )
    out = visits.select(
        "bike_id",
        "station_id",
        "first_ts",
        "last_ts",
        "readings",
        ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(3.6e9)).alias("dwell_hours"),
        F.col("_visit").alias("visit_seq"),
    )
    return out if keep_seq else out.drop("visit_seq")


def station_flows(t: DataFrame) -> DataFrame:
    """Origin-destination counts of vehicles moving between different stations.

    Visits of one vehicle, ordered by first and last time, follow bike order, and adjacent
    visits at different stations make one move whatever free-floating readings lie between
    them. Dropping the readings without a station therefore leaves a sequence in which a
    move is exactly a change of station between consecutive readings, so one ordered pass
    finds every move.
    """
    docked = t.where(
        F.col("bike_id").isNotNull() & F.col("ts").isNotNull() & F.col("station_id").isNotNull()
    ).select(*TELEMETRY_COLUMNS)
    moves = with_previous(docked, {"from_station": "station_id"})
    moves = moves.where(F.col("from_station").isNotNull() & (F.col("from_station") != F.col("station_id")))
    pairs = moves.groupBy("from_station", F.col("station_id").alias("to_station"), "bike_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("from_station", "to_station").agg(F.sum("_n").alias("moves"), F.count(F.lit(1)).alias("bikes"))


# ---- Reference SQL (DuckDB) over the readings and stations tables ----

STATION_CROWDING_SQL = f"SELECT station_id, count(*) AS bikes FROM ({TO_TELEMETRY_SQL}) t GROUP BY 1"

STATION_ACTIVITY_SQL = f"""
SELECT station_id, count(DISTINCT bike_id) AS distinct_bikes_24h, count(*) AS events_24h
FROM ({TO_TELEMETRY_SQL}) t
WHERE ts >= TIMESTAMP '2026-02-16 00:00:00' - INTERVAL 24 HOUR
GROUP BY 1
"""

STATION_CHURN_SQL = f"""
WITH a AS ({STATION_ACTIVITY_SQL}), c AS ({STATION_CROWDING_SQL})
SELECT a.station_id, a.distinct_bikes_24h, a.events_24h, c.bikes AS current_bikes,
       a.distinct_bikes_24h / c.bikes AS churn_rate
FROM a LEFT JOIN c ON c.station_id = a.station_id
"""

STATION_CHURN_PCT_SQL = f"SELECT *, churn_rate * 100 AS churn_pct FROM ({STATION_CHURN_SQL}) s"

STATION_OCCUPANCY_LATEST_SQL = f"SELECT station_id, count(*) AS bikes FROM ({LATEST_PER_BIKE_SQL}) l GROUP BY 1"

STATION_FILL_STATUS_SQL = f"""
SELECT s.station_id, s.name, s.capacity, coalesce(o.bikes, 0) AS bikes,
       coalesce(o.bikes, 0) * 100.0 / s.capacity AS pct_full,
       CASE WHEN coalesce(o.bikes, 0) = 0 THEN 'empty'
            WHEN coalesce(o.bikes, 0) >= s.capacity THEN 'full' ELSE 'ok' END AS status
FROM stations s LEFT JOIN ({STATION_OCCUPANCY_LATEST_SQL}) o ON o.station_id = s.station_id
WHERE s.capacity > 0
"""

_VISITS_WITH_SEQ_SQL = f"""
WITH r AS (
  SELECT t.*, row_number() OVER ({BIKE_ORDER_SQL}) AS rn,
         lag(station_id) OVER ({BIKE_ORDER_SQL}) AS prev_station
  FROM ({TO_TELEMETRY_SQL}) t WHERE bike_id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT r.*, max(CASE WHEN station_id IS NOT NULL
                        AND (prev_station IS NULL OR prev_station <> station_id) THEN rn END)
              OVER (PARTITION BY bike_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS visit
  FROM r)
SELECT bike_id, any_value(station_id) AS station_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS readings, (epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9 AS dwell_hours,
       visit AS visit_seq
FROM s WHERE station_id IS NOT NULL GROUP BY bike_id, visit
"""

STATION_VISITS_SQL = f"""
SELECT bike_id, station_id, first_ts, last_ts, readings, dwell_hours FROM ({_VISITS_WITH_SEQ_SQL}) v
"""

STATION_FLOWS_SQL = f"""
WITH v AS ({_VISITS_WITH_SEQ_SQL}),
m AS (
  SELECT bike_id, station_id AS to_station,
         lag(station_id) OVER (PARTITION BY bike_id ORDER BY first_ts, last_ts, visit_seq) AS from_station
  FROM v)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT bike_id) AS bikes
FROM m WHERE from_station IS NOT NULL AND from_station <> to_station GROUP BY 1, 2
"""
