"""From feed rows to the telemetry table, and checks on telemetry quality.

``to_telemetry`` is the one mapping every analysis starts from: it copies identifiers exactly,
parses the report time, and splits the GeoJSON point (longitude first) into two columns. It
drops nothing, so data problems stay visible to :func:`validate_readings` and the other
quality reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.geo import valid_point
from fleetscope.functions.time import parse_event_time, seconds_between
from fleetscope.sources.tables import TELEMETRY_COLUMNS


def telemetry_columns(
    bike_id: str = "bike_id",
    time_text: str = "last_updated_dt",
    range_m: str = "current_range_meters",
    coordinates: str = "coordinates",
    station_id: str = "station_id",
) -> list:
    """The six telemetry column expressions over feed fields of the given names."""
    return [
        F.col(bike_id).cast("string").alias("bike_id"),
        parse_event_time(time_text).alias("ts"),
        F.col(range_m).cast("double").alias("range_m"),
        F.get(F.col(coordinates), 0).alias("lon"),
        F.get(F.col(coordinates), 1).alias("lat"),
        F.col(station_id).cast("string").alias("station_id"),
    ]


def to_telemetry(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One telemetry row per feed row: bike_id, ts, range_m, lon, lat, station_id.

    ``keep`` names extra input columns (such as ``run_id`` and ``fetched_at``) to carry in
    front of the six. Points with fewer than two elements give NULL coordinates; extra
    elements (altitude) are ignored.
    """
    return readings.select(*[F.col(k) for k in keep], *telemetry_columns())


def validate_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split telemetry into clean rows and a quarantine of unusable rows with their reason.

    The first failing check names the reason: ``no_bike``, ``bad_time``, ``bad_point``,
    ``bad_range`` (NULL or negative). Returns ``(clean, quarantine)``; the quarantine keeps
    ``run_id`` and ``fetched_at`` so the source fetch can be traced.
    """
    t = to_telemetry(readings, keep=("run_id", "fetched_at"))
    reason = (
        F.when(F.col("bike_id").isNull(), "no_bike")
        .when(F.col("ts").isNull(), "bad_time")
        .when(~valid_point("lat", "lon"), "bad_point")
        .when(F.col("range_m").isNull() | (F.col("range_m") < 0), "bad_range")
    )
    tagged = t.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(*TELEMETRY_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def dedupe_readings(t: DataFrame) -> DataFrame:
    """One row per distinct telemetry row (NULL equals NULL) with its number of copies.

    Grouping does the work with a map-side partial count, so a reading repeated across many
    runs is combined before the shuffle.
    """
    return t.groupBy(*TELEMETRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def late_and_future_readings(readings: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Readings whose report time lies after the fetch (``future``) or lags it too much (``late``)."""
    t = to_telemetry(readings, keep=("run_id", "fetched_at"))
    lag_s = seconds_between("fetched_at", "ts")
    kind = F.when(F.col("ts") > F.col("fetched_at"), "future").when(lag_s > late_after_s, "late")
    return (
        t.where(F.col("ts").isNotNull())
        .select(
            "run_id", "fetched_at", "bike_id", "ts",
            # Whole seconds rounded toward zero.
            ((F.unix_micros("fetched_at") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
            kind.alias("kind"),
        )
        .where(F.col("kind").isNotNull())
    )


# Reference SQL (DuckDB): the telemetry mapping as select expressions over feed fields.
# Report times follow the accepted shape only; zoned text is converted to UTC, text without
# a zone is UTC.
EVENT_TIME_SQL = r"""
       CASE WHEN regexp_full_match(last_updated_dt,
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
            THEN CASE WHEN regexp_matches(last_updated_dt, '(Z|[+-]\d{2}:\d{2})$')
                      THEN try_cast(last_updated_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                      ELSE try_cast(last_updated_dt AS TIMESTAMP) END
       END"""

TELEMETRY_EXPRESSIONS_SQL = f"""
       CAST(bike_id AS VARCHAR) AS bike_id,
       {EVENT_TIME_SQL} AS ts,
       CAST(current_range_meters AS DOUBLE) AS range_m,
       coordinates[1] AS lon,
       coordinates[2] AS lat,
       CAST(station_id AS VARCHAR) AS station_id"""

TELEMETRY_SQL = f"""
SELECT {TELEMETRY_EXPRESSIONS_SQL},
       run_id,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM readings
"""

# Telemetry with the six columns in order, plus run_id and fetched_at (naive UTC) after them.
TELEMETRY_FULL_SQL = TELEMETRY_SQL

TO_TELEMETRY_SQL = f"SELECT bike_id, ts, range_m, lon, lat, station_id FROM ({TELEMETRY_FULL_SQL}) t"

VALID_POINT_SQL = (
    "(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) "
    "AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"
)

VALIDATE_READINGS_SQL = f"""
SELECT * FROM (
  SELECT run_id, fetched_at, bike_id, ts, range_m, lon, lat, station_id,
         CASE WHEN bike_id IS NULL THEN 'no_bike'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN NOT {VALID_POINT_SQL} THEN 'bad_point'
              WHEN range_m IS NULL OR range_m < 0 THEN 'bad_range' END AS reason
  FROM ({TELEMETRY_FULL_SQL}) t) q
WHERE reason IS NOT NULL
"""

DEDUPE_READINGS_SQL = f"""
SELECT bike_id, ts, range_m, lon, lat, station_id, count(*) AS copies
FROM ({TO_TELEMETRY_SQL}) t
GROUP BY ALL
"""

LATE_AND_FUTURE_READINGS_SQL = f"""
SELECT run_id, fetched_at, bike_id, ts,
       CAST(trunc((epoch_us(fetched_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds,
       CASE WHEN ts > fetched_at THEN 'future' ELSE 'late' END AS kind
FROM ({TELEMETRY_FULL_SQL}) t
WHERE ts IS NOT NULL
  AND (ts > fetched_at OR (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 > 3600)
"""
