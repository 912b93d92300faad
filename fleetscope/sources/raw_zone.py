"""The raw zone: fetched feed documents stored unchanged, one gzip file per UTC minute.

Layout: ``<root>/dt=YYYY-MM-DD/hhmm=HHmm/part-*.txt.gz``. Landing keeps only successful
fetches (HTTP 2xx) and, per minute, the latest fetch (then the greatest snapshot id), whichever
run brings it. ``<root>/_landed`` lists the stored fetches, so landing a fetch again, or an
earlier one, leaves the minute's file as it is.

Archives with one file per minute under ``YYYY/MM/DD/HH/MM.json.gz`` are read as well. Documents
are read whole and parsed with a declared schema. Text that is no number in a number field makes
only that field NULL; a document that is not valid JSON is reported in ``corrupt_record`` with
its full text, or fails the read under ``mode="FAILFAST"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.sources.tables import read_or_empty

# The fields of a fleet feed document that the analyses use; other fields are ignored.
FEATURE_SCHEMA = T.StructType([
    T.StructField("geometry", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("properties", T.StructType([
        T.StructField("bike_id", T.StringType()),
        T.StructField("last_updated_dt", T.StringType()),
        T.StructField("current_range_meters", T.DoubleType()),
        T.StructField("station_id", T.StringType()),
    ])),
])
CORRUPT = "corrupt_record"
# What documents are parsed with: numbers as text, so that a wrong one spoils nothing else.
_TEXT_SCHEMA = (
    "features array<struct<geometry: struct<coordinates: array<string>>, properties: struct<"
    f"bike_id: string, last_updated_dt: string, current_range_meters: string, station_id: string>>>, {CORRUPT} string"
)
_FETCH_SCHEMA = "minute timestamp, fetched_at timestamp, snapshot_id long, dt string"

_LAYOUT = r"(\d{4})[-/](\d{2})[-/](\d{2})/(?:hhmm=)?(\d{2})/?(\d{2})[./]"


def minute_from_path(path: Column) -> Column:
    """The stored minute, recovered from a file's place in the layout."""
    part = [F.regexp_extract(path, _LAYOUT, i) for i in range(1, 6)]
    return F.try_to_timestamp(F.concat(F.concat_ws("-", *part[:3]), F.lit(" "), F.concat_ws(":", *part[3:]), F.lit(":00")))


def winning_fetches(snapshots: DataFrame) -> DataFrame:
    """Per UTC minute, the successful fetch to store: latest ``fetched_at``, then greatest id."""
    ok = snapshots.where(F.col("http_status").between(200, 299))
    per_minute = ok.groupBy(F.date_trunc("minute", "fetched_at").alias("minute")).agg(
        F.max(F.struct("fetched_at", "snapshot_id", "payload")).alias("_w")
    )
    return per_minute.select("minute", "_w.*")


def land_raw_snapshots(snapshots: DataFrame, root: str) -> None:
    """Store each minute's winning payload unchanged as one gzip file.

    A minute that already holds this fetch or a later one is left alone. Each minute is hashed
    to one task, so it is written as exactly one file. The list of stored fetches is written
    last: a run that breaks off before that is simply repeated.
    """
    listed = f"{root}/_landed/fetches"
    winners = winning_fetches(snapshots).withColumn("dt", F.date_format("minute", "yyyy-MM-dd"))
    # Only the list's folders of these days are read: one short text for each day of the batch.
    days = [r.dt for r in winners.select("dt").distinct().collect()]
    stored = read_or_empty(snapshots.sparkSession, listed, _FETCH_SCHEMA).where(F.col("dt").isin(days)).groupBy("dt", "minute").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("_stored")
    )
    newer = F.col("_stored").isNull() | (F.struct("fetched_at", F.col("snapshot_id").cast("long").alias("snapshot_id")) > F.col("_stored"))
    fresh = winners.join(stored, ["dt", "minute"], "left").where(newer)
    # Given their number, tasks are not merged: one alone would write many small files in turn.
    tasks = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        fresh.select("dt", F.date_format("minute", "HHmm").alias("hhmm"), "payload")
        .repartition(tasks, "dt", "hhmm")
        .write.partitionBy("dt", "hhmm")
        .option("compression", "gzip")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .text(root)
    )
    fetches = fresh.select("minute", "fetched_at", F.col("snapshot_id").cast("long").alias("snapshot_id"), "dt")
    fetches.repartition(tasks, "dt").write.partitionBy("dt").mode("append").parquet(listed)


# File streams ignore files much older than the newest one unless told otherwise; late fetches count.
ANY_AGE = "36500d"


def _payloads(files: DataFrame) -> DataFrame:
    # The text writer ends each file with one line separator; drop exactly that one.
    return files.select(
        minute_from_path(F.col("_metadata.file_path")).alias("minute"),
        F.regexp_replace(F.col("value"), r"\n\z", "").alias("payload"),
    )


def read_raw_payloads(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every stored file below ``root`` (folders or single files) as ``(minute, payload)``,
    byte-identical to the landed text."""
    return _payloads(spark.read.option("recursiveFileLookup", True).text(root, wholetext=True))


def is_json(payload: Column) -> Column:
    """Whether a text is exactly one JSON value.

    Parsers stop where a value ends and ignore the rest. In an array with the text's length after
    it, a value with something behind it no longer gives these two elements.
    """
    size = F.length(payload).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(","), size, F.lit("]")), "array<string>", strict)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == size), F.lit(False))


def parse_document(payload: Column) -> Column:
    """A document's ``features`` and, where it is not valid JSON, its text as ``corrupt_record``."""
    parsed = F.from_json(payload, _TEXT_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT})
    broken = ~is_json(payload)  # a document whose parts have unexpected types is still JSON

    def typed(f: Column) -> Column:
        numbers = F.transform(f["geometry"]["coordinates"], lambda x: x.try_cast("double"))
        p = f["properties"]
        return F.struct(
            F.when(f["geometry"].isNotNull(), F.struct(numbers.alias("coordinates"))).alias("geometry"),
            F.when(p.isNotNull(), F.struct(
                p["bike_id"].alias("bike_id"),
                p["last_updated_dt"].alias("last_updated_dt"),
                p["current_range_meters"].try_cast("double").alias("current_range_meters"),
                p["station_id"].alias("station_id"),
            )).alias("properties"),
        )

    return F.struct(
        F.when(~broken, F.transform(parsed["features"], typed)).alias("features"),
        F.when(broken, payload).alias(CORRUPT),
    )


def parse_payloads(payloads: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """``(minute, payload)`` as ``minute``, ``features`` and ``corrupt_record``."""
    parsed = payloads.select("minute", parse_document(F.col("payload")).alias("d")).select("minute", "d.*")
    if mode == "FAILFAST":
        failed = F.raise_error(F.concat(F.lit("not valid JSON: the document of "), F.coalesce(F.col("minute").cast("string"), F.lit("an unknown minute"))))
        parsed = parsed.withColumn("features", F.when(F.col(CORRUPT).isNotNull(), failed).otherwise(F.col("features")))
    return parsed


def read_raw_snapshots(spark: SparkSession, root: str, mode: str = "PERMISSIVE", paths: list[str] | None = None) -> DataFrame:
    """One row per stored file: ``minute``, ``features`` and ``corrupt_record``.

    ``paths`` restricts the scan to some day folders (``<root>/dt=...``) of the zone.
    """
    return parse_payloads(read_raw_payloads(spark, paths or root), mode)


def stream_raw_snapshots(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw zone as a stream of files, each file's document once, in arrival order."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_payloads(_payloads(reader.text(root, wholetext=True)))


def explode_features(raw: DataFrame) -> DataFrame:
    """One row per element of every parsed ``features`` array, with its point and properties.

    Corrupt documents and empty or NULL arrays give no rows; repeated features are all kept.
    """
    return raw.select("minute", F.explode("features").alias("f")).select("minute", *feature_columns())


def feature_columns() -> list[Column]:
    """The point and properties of a feature ``f``."""
    names = ("bike_id", "last_updated_dt", "current_range_meters", "station_id")
    return [F.col("f.geometry.coordinates").alias("coordinates"), *(F.col(f"f.properties.{n}").alias(n) for n in names)]


# ---- Reference SQL (DuckDB) over the feed_snapshots table ----

# The stored minutes: per minute the latest successful fetch (then the greatest id).
LAND_RAW_SNAPSHOTS_SQL = """
SELECT minute, payload FROM (
  SELECT date_trunc('minute', fetched_at AT TIME ZONE 'UTC') AS minute, payload,
         row_number() OVER (PARTITION BY date_trunc('minute', fetched_at AT TIME ZONE 'UTC')
                            ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM feed_snapshots WHERE http_status BETWEEN 200 AND 299) w
WHERE rn = 1
"""

EXPLODE_FEATURES_SQL = f"""
WITH d AS (SELECT minute, payload FROM ({LAND_RAW_SNAPSHOTS_SQL}) w WHERE json_valid(payload)),
f AS (SELECT minute, unnest(CAST(json_extract(payload, '$.features') AS JSON[])) AS f FROM d)
SELECT minute,
       CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[]) AS coordinates,
       json_extract_string(f, '$.properties.bike_id') AS bike_id,
       json_extract_string(f, '$.properties.last_updated_dt') AS last_updated_dt,
       CAST(json_extract(f, '$.properties.current_range_meters') AS DOUBLE) AS current_range_meters,
       json_extract_string(f, '$.properties.station_id') AS station_id
FROM f
"""
