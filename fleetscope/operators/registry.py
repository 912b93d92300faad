"""Feed against fleet registry: unknown vehicles, never-seen vehicles, retired yet listed.

Vehicle ids are compared exactly, so ids that arrive upper-cased or padded count as unknown:
that is the data problem these reports exist to surface. Readings are aggregated per vehicle
before they meet the registry, so the joins see one row per vehicle, not one per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.telemetry import TELEMETRY_EXPRESSIONS_SQL, TELEMETRY_SQL, to_telemetry
from fleetscope.sources.tables import TELEMETRY_COLUMNS


def unregistered_vehicles(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Feed vehicle ids without a registry row: readings count and first/last fetch."""
    per_bike = readings.where(F.col("bike_id").isNotNull()).groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return per_bike.join(vehicles.select("bike_id"), "bike_id", "left_anti")


def unseen_registered_vehicles(vehicles: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry rows whose id never appears in the readings."""
    seen = readings.where(F.col("bike_id").isNotNull()).select("bike_id").distinct()
    return vehicles.join(seen, "bike_id", "left_anti").select("bike_id", "vehicle_type_id", "commissioned_at", "retired_at")


def retired_but_reporting(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Retired vehicles still listed after their retirement: rows after it and the last one."""
    retired = vehicles.where(F.col("retired_at").isNotNull()).select("bike_id", "retired_at")
    # Collapse repeated listings of one fetch before the join.
    fetches = readings.where(F.col("bike_id").isNotNull()).groupBy("bike_id", "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    after = fetches.join(retired, "bike_id").where(F.col("fetched_at") > F.col("retired_at"))
    return after.groupBy("bike_id", "retired_at").agg(
        F.sum("_n").alias("readings_after"), F.max("fetched_at").alias("last_fetched")
    )


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain_id(id_: str | Column) -> Column:
    """An id without spaces at its ends, A-Z in lower case."""
    return F.translate(F.trim(id_), UPPER, LOWER)


def _matched(rows: DataFrame, column: str, known: str, registry: DataFrame) -> DataFrame:
    """Replace an id by the registry id that it matches, and add whether there is one."""
    ids = registry.where(F.col(column).isNotNull()).groupBy(_plain_id(column).alias("_plain")).agg(F.collect_set(column).alias("_ids"))
    # A key that no registry id has keeps rows without an id apart from each other in the join.
    own = F.concat(F.lit(" "), F.xxhash64("run_id", "ts", "lat", "lon", "range_m").cast("string"))
    joined = rows.withColumn("_plain", F.coalesce(_plain_id(column), own)).join(ids, "_plain", "left")
    match = F.when(F.array_contains("_ids", F.col(column)), F.col(column)).when(F.size("_ids") == 1, F.get("_ids", F.lit(0)))
    return joined.withColumn("_match", match).withColumns({
        column: F.coalesce("_match", column), known: F.when(F.col(column).isNotNull(), F.col("_match").isNotNull())
    }).drop("_plain", "_ids", "_match")


def conformed_telemetry(readings: DataFrame, vehicles: DataFrame, stations: DataFrame) -> DataFrame:
    """Telemetry whose vehicle and station ids are those of the registries where they match.

    An id matches the registry id that equals it, or else the only one that does so apart from
    spaces at the ends and the case of A-Z; where several do, none matches. Ids without a match stay
    as they are, but a station id of nothing but spaces becomes NULL. ``bike_known`` and
    ``station_known`` say whether an id matched (NULL without an id). Every reading gives one row,
    and conforming the result again changes nothing.
    """
    t = to_telemetry(readings, keep=("run_id", "fetched_at"))
    t = _matched(_matched(t, "bike_id", "bike_known", vehicles), "station_id", "station_known", stations)
    nowhere = ~F.col("station_known") & (F.trim("station_id") == "")
    return t.withColumns({
        "station_id": F.when(~F.coalesce(nowhere, F.lit(False)), F.col("station_id")),
        "station_known": F.when(~F.coalesce(nowhere, F.lit(False)), F.col("station_known")),
    }).select("run_id", "fetched_at", *TELEMETRY_COLUMNS, "bike_known", "station_known")


# ---- Reference SQL (DuckDB) over the readings and vehicles tables ----


def _match_sql(column: str, table: str) -> str:
    """The registry id that an id of ``t`` matches, as a subquery."""
    plain = lambda c: f"translate(trim({c}, ' '), '{UPPER}', '{LOWER}')"
    return f"""coalesce((SELECT any_value(x.{column}) FROM {table} x WHERE x.{column} = t.{column}),
       (SELECT CASE WHEN count(DISTINCT x.{column}) = 1 THEN any_value(x.{column}) END FROM {table} x
        WHERE {plain(f"x.{column}")} = {plain(f"t.{column}")}))"""


CONFORMED_TELEMETRY_SQL = f"""
WITH b AS (SELECT bike_id, {_match_sql("bike_id", "vehicles")} AS m FROM (SELECT DISTINCT bike_id FROM readings) t),
s AS (SELECT station_id, {_match_sql("station_id", "stations")} AS m FROM (SELECT DISTINCT station_id FROM readings) t)
SELECT t.run_id, t.fetched_at, coalesce(b.m, t.bike_id) AS bike_id, t.ts, t.range_m, t.lon, t.lat,
       coalesce(s.m, CASE WHEN trim(t.station_id, ' ') <> '' THEN t.station_id END) AS station_id,
       CASE WHEN t.bike_id IS NOT NULL THEN b.m IS NOT NULL END AS bike_known,
       CASE WHEN s.m IS NOT NULL OR trim(t.station_id, ' ') <> '' THEN s.m IS NOT NULL END AS station_known
FROM ({TELEMETRY_SQL}) t LEFT JOIN b ON b.bike_id = t.bike_id LEFT JOIN s ON s.station_id = t.station_id
"""

UNREGISTERED_VEHICLES_SQL = """
SELECT bike_id, count(*) AS readings, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched
FROM readings r
WHERE bike_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.bike_id = r.bike_id)
GROUP BY 1
"""

UNSEEN_REGISTERED_VEHICLES_SQL = """
SELECT bike_id, vehicle_type_id, commissioned_at AT TIME ZONE 'UTC' AS commissioned_at,
       retired_at AT TIME ZONE 'UTC' AS retired_at
FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.bike_id = v.bike_id)
"""

RETIRED_BUT_REPORTING_SQL = """
SELECT v.bike_id, v.retired_at AT TIME ZONE 'UTC' AS retired_at, count(*) AS readings_after,
       max(r.fetched_at) AT TIME ZONE 'UTC' AS last_fetched
FROM vehicles v JOIN readings r ON r.bike_id = v.bike_id
WHERE v.retired_at IS NOT NULL AND r.fetched_at > v.retired_at
GROUP BY v.bike_id, v.retired_at
"""


# Full-battery range in metres of each vehicle type, used when the registry row gives none.
TYPE_FULL_RANGE_M = {"scooter-std": 45000.0, "scooter-lr": 60000.0}


def with_full_range(t: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add the resolved ``vehicle_type_id`` and ``full_range_m`` of each reading's vehicle.

    The full range is the registry's ``max_range_meters`` for exactly the same ``bike_id``;
    when that is missing, the full range of the vehicle type, taking the registry's type
    first and then the type the reading reports (``reported_type``). NULL when unknown. The
    registry join is left to adaptive execution, which broadcasts the registry when it is
    small and splits skewed keys otherwise.
    """
    reg = vehicles.select(
        "bike_id", F.col("vehicle_type_id").alias("_reg_type"), F.col("max_range_meters").alias("_reg_max")
    )
    # Rows without an id can match no registry row; they skip the join instead of all
    # hashing to one shuffle partition.
    keyed = t.where(F.col("bike_id").isNotNull()).join(reg, "bike_id", "left")
    unkeyed = t.where(F.col("bike_id").isNull()).withColumns(
        {"_reg_type": F.lit(None).cast("string"), "_reg_max": F.lit(None).cast("double")}
    )
    typed = keyed.unionByName(unkeyed)
    vtype = F.coalesce(F.col("_reg_type"), F.col("reported_type"))
    by_type = F.lit(None).cast("double")
    for name, full in TYPE_FULL_RANGE_M.items():
        by_type = F.when(vtype == name, F.lit(full)).otherwise(by_type)
    return typed.withColumn("vehicle_type_id", vtype).withColumn(
        "full_range_m", F.coalesce(F.col("_reg_max"), by_type)
    ).drop("_reg_type", "_reg_max", "reported_type")


def _typed_telemetry(readings: DataFrame) -> DataFrame:
    t = to_telemetry(readings, keep=("run_id", "fetched_at", "vehicle_type_id"))
    return t.withColumnRenamed("vehicle_type_id", "reported_type")


def range_above_full_battery(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Readings that report more remaining range than their vehicle's full battery.

    A feed sanity check: such readings would give negative discharge percentages. Readings
    whose full range is unknown are not judged. Returns ``run_id, fetched_at, bike_id,
    vehicle_type_id, range_m, full_range_m, excess_m``.
    """
    t = with_full_range(_typed_telemetry(readings).where(F.col("range_m").isNotNull()), vehicles)
    return t.where(F.col("range_m") > F.col("full_range_m")).select(
        "run_id", "fetched_at", "bike_id", "vehicle_type_id", "range_m", "full_range_m",
        (F.col("range_m") - F.col("full_range_m")).alias("excess_m"),
    )


def low_range_alerts_by_type(readings: DataFrame, vehicles: DataFrame, fraction: float = 0.05, default_full_range_m: float = 45000.0) -> DataFrame:
    """Low-range alerts against each vehicle's own full range instead of one fleet value.

    A long-range scooter with 60 km of full range alerts below 3000 m, a standard one below
    2250 m. Vehicles whose full range is unknown use ``default_full_range_m``. Returns the
    six telemetry columns plus ``vehicle_type_id`` and ``limit_m``.
    """
    t = with_full_range(_typed_telemetry(readings), vehicles)
    limit = F.coalesce(F.col("full_range_m"), F.lit(default_full_range_m)) * F.lit(fraction)
    return t.withColumn("limit_m", limit).where(F.col("range_m") < F.col("limit_m")).select(
        "bike_id", "ts", "range_m", "lon", "lat", "station_id", "vehicle_type_id", "limit_m"
    )


# Resolved type and full range per reading, for the checks above.
_FULL_RANGE_SQL = f"""
SELECT t.*, coalesce(v.vehicle_type_id, t.reported_type) AS vehicle_type_id,
       coalesce(v.max_range_meters,
                CASE coalesce(v.vehicle_type_id, t.reported_type)
                     WHEN 'scooter-std' THEN 45000.0 WHEN 'scooter-lr' THEN 60000.0 END) AS full_range_m
FROM (SELECT run_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, vehicle_type_id AS reported_type,
             {TELEMETRY_EXPRESSIONS_SQL}
      FROM readings) t
LEFT JOIN vehicles v ON v.bike_id = t.bike_id
"""

RANGE_ABOVE_FULL_BATTERY_SQL = f"""
SELECT run_id, fetched_at, bike_id, vehicle_type_id, range_m, full_range_m, range_m - full_range_m AS excess_m
FROM ({_FULL_RANGE_SQL}) x WHERE range_m > full_range_m
"""

LOW_RANGE_ALERTS_BY_TYPE_SQL = f"""
SELECT bike_id, ts, range_m, lon, lat, station_id, vehicle_type_id, coalesce(full_range_m, 45000.0) * 0.05 AS limit_m
FROM ({_FULL_RANGE_SQL}) x WHERE range_m < coalesce(full_range_m, 45000.0) * 0.05
"""
