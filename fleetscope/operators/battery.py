"""Battery analyses: discharge events, hourly decay, alerts, ghosts and fleet KPIs.

A discharge event is a pair of consecutive readings of one vehicle (bike order) in which the
remaining range fell and whole-second time advanced. Its ``decay_pct_h`` is the drop as a
percentage of full range for that pair — not divided by the elapsed hours, which the
``per_hour`` variants do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.time import bucket_start, epoch_seconds, hour_of, seconds_interval, timestamp_literal, utc_day
from fleetscope.operators.scalars import with_one_row
from fleetscope.operators.series import BIKE_ORDER_SQL, LATEST_PER_BIKE_SQL, latest_per_bike, previous_reading
from fleetscope.operators.telemetry import TO_TELEMETRY_SQL

# Full-battery range in metres of the standard scooter and the low-range alert share of it.
MAX_RANGE_M = 45000.0
LOW_RANGE_FRACTION = 0.05
STALE_AFTER_S = 6 * 3600
LOOKBACK_S = 24 * 3600
# Bucket lengths of the decay chart, in minutes.
CHART_MINUTES = (15, 60, 360, 1440)


def low_range_limit(max_range_m: float = MAX_RANGE_M, fraction: float = LOW_RANGE_FRACTION) -> float:
    return max_range_m * fraction


def trailing_window(t: DataFrame, as_of, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Readings with ``ts >= as_of - lookback``; later readings are kept, NULL times are not."""
    cutoff = timestamp_literal(as_of) - seconds_interval(lookback_s)
    return t.where(F.col("ts") >= cutoff)


def low_range_alerts(t: DataFrame, max_range_m: float = MAX_RANGE_M, fraction: float = LOW_RANGE_FRACTION) -> DataFrame:
    """Every reading with ``range_m`` strictly below ``max_range_m * fraction``."""
    return t.where(F.col("range_m") < F.lit(low_range_limit(max_range_m, fraction)))


def latest_low_range_alerts(t: DataFrame, max_range_m: float = MAX_RANGE_M, fraction: float = LOW_RANGE_FRACTION) -> DataFrame:
    """At most one alert per vehicle: those whose latest reading is below the limit."""
    return low_range_alerts(latest_per_bike(t), max_range_m, fraction)


def ghost_bikes(t: DataFrame, as_of, stale_after_s: int = STALE_AFTER_S) -> DataFrame:
    """Vehicles whose latest reading is older than ``as_of - stale_after`` (strictly)."""
    cutoff = timestamp_literal(as_of) - seconds_interval(stale_after_s)
    return latest_per_bike(t).where(F.col("ts") < cutoff)


def discharge_events(t: DataFrame, max_range_m: float = MAX_RANGE_M) -> DataFrame:
    """Consecutive reading pairs with falling range and advancing whole-second time.

    Readings without a time sort before all others and are never part of such a pair.
    """
    return discharge_pairs(previous_reading(t.where(F.col("ts").isNotNull())), max_range_m)


def discharge_pairs(p: DataFrame, max_range_m: float = MAX_RANGE_M) -> DataFrame:
    """Discharge events from rows that already carry ``prev_range`` and ``prev_ts``."""
    d_m = F.col("range_m") - F.col("prev_range")
    d_h = (epoch_seconds("ts") - epoch_seconds("prev_ts")) / F.lit(3600.0)
    return (
        p.withColumns({"d_m": d_m, "d_h": d_h})
        .where(F.col("prev_range").isNotNull() & (F.col("d_m") < 0) & (F.col("d_h") > 0))
        .withColumn("decay_pct_h", -F.col("d_m") / F.lit(max_range_m) * F.lit(100.0))
    )


def hourly_decay(t: DataFrame, max_range_m: float = MAX_RANGE_M, per_hour: bool = False, bucket: str = "1 hour") -> DataFrame:
    """Fleet-wide mean discharge per tumbling UTC hour, or other ``bucket``, of the later reading.

    ``hour`` is the start of the bucket. With ``per_hour`` each event contributes its rate
    ``decay_pct_h / d_h`` instead.
    """
    ev = discharge_events(t, max_range_m)
    if per_hour:
        mean = F.avg(F.col("decay_pct_h") / F.col("d_h"))
    else:
        mean = mean_decay_pct(max_range_m)
    means = ev.groupBy(F.window("ts", bucket).alias("bucket")).agg(mean.alias("avg_decay_pct_h"))
    return means.select(F.col("bucket.start").alias("hour"), "avg_decay_pct_h")


def decay_rollup(t: DataFrame, minutes: tuple[int, ...] = CHART_MINUTES, max_range_m: float = MAX_RANGE_M) -> DataFrame:
    """Fleet-wide mean discharge per time bucket at several bucket lengths, for a chart at any zoom.

    Events are summed once, in buckets that fit into all the lengths; every length is then put
    together from those few sums.
    """
    fine = discharge_events(t, max_range_m).groupBy(bucket_start("ts", math.gcd(*minutes)).alias("start_at")).agg(
        F.count("*").alias("events"), F.sum(-F.col("d_m")).alias("lost_m")
    )
    each = fine.withColumn("bucket_minutes", F.explode(F.array(*map(F.lit, minutes))))
    return each.groupBy("bucket_minutes", bucket_start("start_at", F.col("bucket_minutes")).alias("start_at")).agg(
        F.sum("events").alias("events"), (F.sum("lost_m") * 100.0 / (F.lit(max_range_m) * F.sum("events"))).alias("avg_decay_pct_h")
    )


def mean_decay_pct(max_range_m: float = MAX_RANGE_M):
    """Mean ``decay_pct_h`` of a group of events, as metres lost over events and full range.

    Equal to the mean of the per-event percentages, but the sum runs over metres, which are
    mostly whole numbers, so the result does not depend on summation order.
    """
    return F.sum(-F.col("d_m")) * F.lit(100.0) / (F.lit(max_range_m) * F.count(F.lit(1)))


def battery_swaps(t: DataFrame) -> DataFrame:
    """Consecutive readings where the range rose: a battery swap or a charge."""
    p = previous_reading(t)
    return p.where(
        F.col("prev_range").isNotNull() & F.col("range_m").isNotNull() & (F.col("range_m") > F.col("prev_range"))
    ).select("bike_id", "ts", "prev_ts", "prev_range", "range_m", (F.col("range_m") - F.col("prev_range")).alias("gain_m"))


def bike_daily_discharge(t: DataFrame, max_range_m: float = MAX_RANGE_M) -> DataFrame:
    """Per vehicle and UTC day: discharge events, metres of range used and percent used."""
    ev = discharge_events(t, max_range_m)
    return ev.groupBy("bike_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(-F.col("d_m")).alias("discharged_m"),
        (F.sum(-F.col("d_m")) * F.lit(100.0) / F.lit(max_range_m)).alias("decay_pct"),
    )


def decay_by_vehicle_type(t: DataFrame, vehicles: DataFrame, max_range_m: float = MAX_RANGE_M) -> DataFrame:
    """Mean discharge per event for each registered vehicle type and UTC day.

    Events are aggregated per vehicle and day first, so the registry join sees one row per
    vehicle-day rather than one per event.
    """
    ev = discharge_events(t, max_range_m)
    per_bike = ev.groupBy("bike_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(-F.col("d_m")).alias("lost_m")
    )
    typed = per_bike.join(vehicles.select("bike_id", "vehicle_type_id"), "bike_id", "left")
    return typed.groupBy("vehicle_type_id", "day").agg(
        F.sum("n").alias("events"),
        (F.sum("lost_m") * F.lit(100.0) / (F.lit(max_range_m) * F.sum("n"))).alias("avg_decay_pct"),
    )


def abnormal_discharge_bikes(t: DataFrame, max_range_m: float = MAX_RANGE_M, min_events: int = 5, z: float = 3.0) -> DataFrame:
    """Vehicles whose mean discharge per event lies more than ``z`` deviations above the fleet."""
    ev = discharge_events(t, max_range_m).where(F.col("bike_id").isNotNull())
    bikes = ev.groupBy("bike_id").agg(F.count(F.lit(1)).alias("events"), mean_decay_pct(max_range_m).alias("mean_decay_pct"))
    bikes = bikes.where(F.col("events") >= min_events)
    stats = bikes.agg(F.avg("mean_decay_pct").alias("_mu"), F.stddev_pop("mean_decay_pct").alias("_sigma"), F.count(F.lit(1)).alias("_n"))
    scored = with_one_row(bikes, stats)
    return (
        scored.where((F.col("_n") >= 2) & (F.col("_sigma") > 0))
        .withColumn("z_score", (F.col("mean_decay_pct") - F.col("_mu")) / F.col("_sigma"))
        .where(F.col("z_score") > z)
        .select("bike_id", "events", "mean_decay_pct", "z_score")
    )


def discharge_rates(t: DataFrame, as_of, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Metres of range each vehicle lost per hour, over its recent discharge events."""
    recent = trailing_window(discharge_events(t), as_of, lookback_s)
    return recent.where(F.col("bike_id").isNotNull()).groupBy("bike_id").agg(
        (F.sum(-F.col("d_m")) / F.sum("d_h")).alias("rate_m_per_h")
    )


def depletion_eta(t: DataFrame, as_of, lookback_s: int = LOOKBACK_S, max_range_m: float = MAX_RANGE_M, fraction: float = LOW_RANGE_FRACTION) -> DataFrame:
    """Hours until each vehicle reaches the low-range limit at its recent discharge rate."""
    limit = low_range_limit(max_range_m, fraction)
    latest = latest_per_bike(t).where(F.col("bike_id").isNotNull() & (F.col("range_m") >= limit))
    return latest.join(discharge_rates(t, as_of, lookback_s), "bike_id", "left").select(
        "bike_id",
        "range_m",
        "rate_m_per_h",
        ((F.col("range_m") - F.lit(limit)) / F.col("rate_m_per_h")).alias("eta_hours"),
    )


def daily_fleet_kpis(t: DataFrame, max_range_m: float = MAX_RANGE_M, fraction: float = LOW_RANGE_FRACTION) -> DataFrame:
    """Headline figures per UTC day: readings, vehicles, alerts, discharge events, mean decay."""
    limit = low_range_limit(max_range_m, fraction)
    days = t.where(F.col("ts").isNotNull()).groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("bike_id").alias("bikes"),
        F.count(F.when(F.col("range_m") < limit, 1)).alias("alerts"),
    )
    ev = discharge_events(t, max_range_m).groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), mean_decay_pct(max_range_m).alias("avg_decay_pct")
    )
    return days.join(ev, "day", "left").select(
        "day", "readings", "bikes", "alerts", F.coalesce("events", F.lit(0)).alias("events"), "avg_decay_pct"
    )


# ---- Reference SQL (DuckDB) over the readings table ----

PREVIOUS_READING_SQL = f"""
SELECT bike_id, ts, range_m, lon, lat, station_id,
       lag(range_m) OVER w AS prev_range, lag(ts) OVER w AS prev_ts
FROM ({TO_TELEMETRY_SQL}) t
WINDOW w AS ({BIKE_ORDER_SQL})
"""

DISCHARGE_EVENTS_SQL = f"""
SELECT *, -d_m / 45000.0 * 100.0 AS decay_pct_h FROM (
  SELECT p.*, range_m - prev_range AS d_m,
         (epoch_us(ts) // 1000000 - epoch_us(prev_ts) // 1000000) / 3600.0 AS d_h
  FROM ({PREVIOUS_READING_SQL}) p) e
WHERE prev_range IS NOT NULL AND d_m < 0 AND d_h > 0
"""

HOURLY_DECAY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, sum(-d_m) * 100.0 / (45000.0 * count(*)) AS avg_decay_pct_h
FROM ({DISCHARGE_EVENTS_SQL}) e GROUP BY 1
"""

DECAY_ROLLUP_SQL = f"""
SELECT CAST(m AS INTEGER) AS bucket_minutes, make_timestamp(epoch_us(ts) // (m * 60000000) * (m * 60000000)) AS start_at,
       count(*) AS events, avg(decay_pct_h) AS avg_decay_pct_h
FROM ({DISCHARGE_EVENTS_SQL}) e, (SELECT unnest([15, 60, 360, 1440]::BIGINT[]) AS m) b GROUP BY 1, 2
"""

HOURLY_DECAY_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, avg(decay_pct_h / d_h) AS avg_decay_pct_h
FROM ({DISCHARGE_EVENTS_SQL}) e GROUP BY 1
"""

LOW_RANGE_ALERTS_SQL = f"SELECT * FROM ({TO_TELEMETRY_SQL}) t WHERE range_m < 2250"

LATEST_LOW_RANGE_ALERTS_SQL = f"SELECT * FROM ({LATEST_PER_BIKE_SQL}) l WHERE range_m < 2250"

GHOST_BIKES_SQL = f"""
SELECT * FROM ({LATEST_PER_BIKE_SQL}) l
WHERE ts < TIMESTAMP '2026-02-16 00:00:00' - INTERVAL 6 HOUR
"""

TRAILING_WINDOW_SQL = f"""
SELECT * FROM ({TO_TELEMETRY_SQL}) t WHERE ts >= TIMESTAMP '2026-02-16 00:00:00' - INTERVAL 24 HOUR
"""

BATTERY_SWAPS_SQL = f"""
SELECT bike_id, ts, prev_ts, prev_range, range_m, range_m - prev_range AS gain_m
FROM ({PREVIOUS_READING_SQL}) p
WHERE prev_range IS NOT NULL AND range_m IS NOT NULL AND range_m > prev_range
"""

BIKE_DAILY_DISCHARGE_SQL = f"""
SELECT bike_id, CAST(ts AS DATE) AS day, count(*) AS events,
       sum(-d_m) AS discharged_m, sum(-d_m) * 100.0 / 45000.0 AS decay_pct
FROM ({DISCHARGE_EVENTS_SQL}) e GROUP BY 1, 2
"""

DECAY_BY_VEHICLE_TYPE_SQL = f"""
SELECT v.vehicle_type_id, CAST(e.ts AS DATE) AS day, count(*) AS events,
       sum(-e.d_m) * 100.0 / (45000.0 * count(*)) AS avg_decay_pct
FROM ({DISCHARGE_EVENTS_SQL}) e LEFT JOIN vehicles v ON v.bike_id = e.bike_id
GROUP BY 1, 2
"""

ABNORMAL_DISCHARGE_BIKES_SQL = f"""
WITH b AS (
  SELECT bike_id, count(*) AS events, sum(-d_m) * 100.0 / (45000.0 * count(*)) AS mean_decay_pct
  FROM ({DISCHARGE_EVENTS_SQL}) e WHERE bike_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5),
s AS (SELECT avg(mean_decay_pct) AS mu, stddev_pop(mean_decay_pct) AS sigma, count(*) AS n FROM b)
SELECT bike_id, events, mean_decay_pct, (mean_decay_pct - mu) / sigma AS z_score
FROM b, s WHERE n >= 2 AND sigma > 0 AND (mean_decay_pct - mu) / sigma > 3
"""

DEPLETION_ETA_SQL = f"""
WITH r AS (
  SELECT bike_id, sum(-d_m) / sum(d_h) AS rate_m_per_h FROM ({DISCHARGE_EVENTS_SQL}) e
  WHERE ts >= TIMESTAMP '2026-02-16 00:00:00' - INTERVAL 24 HOUR AND bike_id IS NOT NULL GROUP BY 1)
SELECT l.bike_id, l.range_m, r.rate_m_per_h, (l.range_m - 2250) / r.rate_m_per_h AS eta_hours
FROM ({LATEST_PER_BIKE_SQL}) l LEFT JOIN r ON r.bike_id = l.bike_id
WHERE l.bike_id IS NOT NULL AND l.range_m >= 2250
"""

DAILY_FLEET_KPIS_SQL = f"""
WITH d AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT bike_id) AS bikes,
         count(*) FILTER (WHERE range_m < 2250) AS alerts
  FROM ({TO_TELEMETRY_SQL}) t WHERE ts IS NOT NULL GROUP BY 1),
e AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS events, sum(-d_m) * 100.0 / (45000.0 * count(*)) AS avg_decay_pct
  FROM ({DISCHARGE_EVENTS_SQL}) x GROUP BY 1)
SELECT d.day, d.readings, d.bikes, d.alerts, coalesce(e.events, 0) AS events, e.avg_decay_pct
FROM d LEFT JOIN e ON e.day = d.day
"""
