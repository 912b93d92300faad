"""Feed document checks: which fetched documents ingestion cannot use, and what each holds.

Documents are examined where they lie, one row per document with array functions, so these
reports need no shuffle beyond the per-minute choice of the stored fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.time import parse_event_time
from fleetscope.operators.telemetry import EVENT_TIME_SQL
from fleetscope.sources.raw_zone import CORRUPT, EXPLODE_FEATURES_SQL, FEATURE_SCHEMA, LAND_RAW_SNAPSHOTS_SQL, is_json, parse_document


def snapshot_problems(snapshots: DataFrame) -> DataFrame:
    """Fetched documents that ingestion cannot use, with the first problem that applies:
    ``failed_fetch``, ``superseded`` (a later 2xx fetch in the same minute), ``corrupt``,
    ``no_features``."""
    ok = F.col("http_status").between(200, 299)
    minute = F.date_trunc("minute", "fetched_at")
    rows = snapshots.withColumn("_minute", minute)
    winners = rows.where(ok).groupBy("_minute").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_w"))
    doc = parse_document(F.col("payload"))
    tagged = rows.join(winners, "_minute", "left").withColumn("_doc", doc)
    n_features = F.coalesce(F.size(F.col("_doc.features")), F.lit(0))
    problem = (
        F.when(~ok, "failed_fetch")
        .when(F.col("_w.snapshot_id") != F.col("snapshot_id"), "superseded")
        .when(F.col(f"_doc.{CORRUPT}").isNotNull(), "corrupt")
        .when(F.when(F.col("_doc.features").isNull(), 0).otherwise(n_features) == 0, "no_features")
    )
    return tagged.select("snapshot_id", "fetched_at", "http_status", problem.alias("problem")).where(F.col("problem").isNotNull())


def snapshot_summary(raw: DataFrame) -> DataFrame:
    """Per stored, parseable document: features, distinct vehicles, bad times, missing points."""
    parsed = raw.where(F.col(CORRUPT).isNull())
    feats = F.coalesce(F.col("features"), F.array().cast(T.ArrayType(FEATURE_SCHEMA)))
    ids = F.filter(F.transform(feats, lambda f: f["properties"]["bike_id"]), lambda b: b.isNotNull())
    bad_time = F.filter(feats, lambda f: parse_event_time(f["properties"]["last_updated_dt"]).isNull())
    no_point = F.filter(
        feats,
        lambda f: f["geometry"]["coordinates"].isNull() | (F.size(f["geometry"]["coordinates"]) < 2),
    )
    return parsed.select(
        "minute",
        F.size(feats).cast("long").alias("features"),
        F.size(F.array_distinct(ids)).cast("long").alias("bikes"),
        F.size(bad_time).cast("long").alias("bad_times"),
        F.size(no_point).cast("long").alias("no_point"),
    )


# JSON type of a variant by the first word of its schema; every other scalar is a number.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def feed_schema_drift(documents: DataFrame) -> DataFrame:
    """Which properties the features of stored documents carried, with which JSON types and when.

    ``documents`` are ``(minute, payload)``. Renamed, retyped and new fields show as rows of their
    own. If an object repeats a name, its last value counts, for which the session must let
    variants have repeated names.
    """
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid = documents.where(is_json(F.col("payload")))
    # Features are parsed one by one, so that an odd one does not hide the others.
    features = valid.select("minute", F.explode(F.from_json("payload", "features array<string>")["features"]).alias("f"))
    entries = F.map_entries(F.from_json("f", "properties map<string, variant>")["properties"])
    named = features.select("minute", entries.alias("e")).select(
        "minute", "e", F.explode(F.array_distinct(F.transform("e", lambda x: x["key"]))).alias("property")
    )
    value = F.element_at(F.filter("e", lambda x: x["key"] == F.col("property")), -1)["value"]
    word = F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID"))
    json_type = F.coalesce(F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])[word], F.lit("number"))
    return named.groupBy("property", json_type.alias("json_type")).agg(
        F.count("*").alias("features"), F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute")
    )


# ---- Reference SQL (DuckDB) over the feed_snapshots table ----

FEED_SCHEMA_DRIFT_SQL = f"""
WITH f AS (SELECT minute, unnest(CAST(json_extract(payload, '$.features') AS JSON[])) AS f
           FROM ({LAND_RAW_SNAPSHOTS_SQL}) w WHERE json_valid(payload)),
p AS (SELECT minute, unnest(map_entries(CAST(json_extract(f, '$.properties') AS MAP(VARCHAR, JSON)))) AS e
      FROM f WHERE json_type(f, '$.properties') = 'OBJECT')
SELECT e.key AS property,
       CASE coalesce(json_type(e.value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS features, min(minute) AS first_minute, max(minute) AS last_minute
FROM p GROUP BY 1, 2
"""

SNAPSHOT_PROBLEMS_SQL = """
SELECT snapshot_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, http_status, problem FROM (
  SELECT *, CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'failed_fetch'
                 WHEN rn > 1 THEN 'superseded'
                 WHEN NOT json_valid(payload) THEN 'corrupt'
                 WHEN coalesce(json_array_length(json_extract(payload, '$.features')), 0) = 0 THEN 'no_features'
            END AS problem
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY http_status BETWEEN 200 AND 299,
                                 date_trunc('minute', fetched_at AT TIME ZONE 'UTC')
                    ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
        FROM feed_snapshots) x) y
WHERE problem IS NOT NULL
"""

SNAPSHOT_SUMMARY_SQL = f"""
WITH d AS (SELECT minute FROM ({LAND_RAW_SNAPSHOTS_SQL}) w WHERE json_valid(payload)),
f AS (SELECT minute, bike_id, coordinates,
             {EVENT_TIME_SQL} AS ts
      FROM ({EXPLODE_FEATURES_SQL}) e)
SELECT d.minute, count(f.minute) AS features, count(DISTINCT f.bike_id) AS bikes,
       count(f.minute) FILTER (WHERE f.ts IS NULL) AS bad_times,
       count(f.minute) FILTER (WHERE f.coordinates IS NULL OR len(f.coordinates) < 2) AS no_point
FROM d LEFT JOIN f ON f.minute = d.minute
GROUP BY d.minute
"""
