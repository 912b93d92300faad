"""Per-vehicle time series: predecessor readings, latest readings, sessions and forward fill.

A vehicle's readings are ordered by *bike order*: ``ts`` ascending with NULL first, then
``range_m`` descending with NULL last, then ``lon``, ``lat`` and ``station_id`` ascending with
NULL first. All rows with a NULL ``bike_id`` form one series; ids are compared exactly.

Ordered windows over a single key run in one task, and one key (for instance all readings
without an id) may hold a large share of the data. The operators here therefore split every
series into time chunks (one hour by default) and window within ``(vehicle, chunk)``. What
crosses a chunk boundary — the reading just before a chunk, or the last non-NULL value seen —
is taken from a per-chunk summary table that is itself ordered per vehicle; it holds one row
per vehicle and chunk, so it stays small however many readings a chunk holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.telemetry import TO_TELEMETRY_SQL
from fleetscope.sources.tables import TELEMETRY_COLUMNS

KEY = "_series_key"
CHUNK = "_series_chunk"
POS = "_series_pos"
DEFAULT_CHUNK_SECONDS = 3600
# First of the chunk numbers given to rows without a time; they sort first in bike order.
NULL_TIME_CHUNK = -(2**62)
# Rows without a time are cut by range instead, one chunk for each so many metres.
CHUNK_METRES = 100


def bike_order() -> list[Column]:
    """The total order of one vehicle's readings."""
    return [
        F.col("ts").asc_nulls_first(),
        F.col("range_m").desc_nulls_last(),
        F.col("lon").asc_nulls_first(),
        F.col("lat").asc_nulls_first(),
        F.col("station_id").asc_nulls_first(),
    ]


def bike_order_key() -> Column:
    """A struct whose natural ordering (NULL smallest) equals bike order."""
    return F.struct(
        F.col("ts").alias("k_ts"),
        F.col("range_m").isNull().alias("k_range_null"),
        (-F.col("range_m")).alias("k_neg_range"),
        F.col("lon").alias("k_lon"),
        F.col("lat").alias("k_lat"),
        F.col("station_id").alias("k_station"),
    )


def reading_of(key: str) -> list[Column]:
    """The telemetry columns that a :func:`bike_order_key` was made of: all but the vehicle's id."""
    return [
        F.col(f"{key}.k_ts").alias("ts"),
        (-F.col(f"{key}.k_neg_range")).alias("range_m"),
        F.col(f"{key}.k_lon").alias("lon"),
        F.col(f"{key}.k_lat").alias("lat"),
        F.col(f"{key}.k_station").alias("station_id"),
    ]


def series_key(col: str = "bike_id") -> Column:
    """A non-NULL text key equal for equal ids, with NULL ids as one distinct key."""
    return F.coalesce(F.concat(F.lit("#"), F.col(col).cast("string")), F.lit(""))


def chunk_of(ts: str = "ts", chunk_seconds: int = DEFAULT_CHUNK_SECONDS, range_m: str | None = None) -> Column:
    """Chunk number of a reading, by time; chunk order agrees with bike order.

    Where ``range_m`` is given, readings without a time are cut by it (highest first, missing last),
    so that they do not all meet in one chunk.
    """
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast("long")
    without_time = F.lit(NULL_TIME_CHUNK)
    if range_m:
        low, high = -100_000_000.0, 100_000_000.0
        r = F.greatest(F.lit(low), F.least(F.lit(high), F.col(range_m)))
        steps = F.floor((F.lit(high) - r) / F.lit(CHUNK_METRES))
        without_time = F.lit(NULL_TIME_CHUNK) + F.when(F.col(range_m).isNull(), F.lit(int((high - low) / CHUNK_METRES) + 1)).otherwise(steps)
    return F.coalesce(chunk, without_time)


def ordered_series(
    t: DataFrame,
    key: str = "bike_id",
    order: list[Column] | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    time_col: str = "ts",
) -> DataFrame:
    """Add the series key, the chunk and the 1-based position within the chunk.

    ``order`` must sort by ``time_col`` first (NULL first) so that chunks follow the order.
    """
    chunk = chunk_of(time_col, chunk_seconds, None if order else "range_m")
    order = order or bike_order()
    keyed = t.withColumn(KEY, series_key(key)).withColumn(CHUNK, chunk)
    w = Window.partitionBy(KEY, CHUNK).orderBy(*order)
    return keyed.withColumn(POS, F.row_number().over(w))


def _chunk_window(order: list[Column] | None = None) -> Window:
    return Window.partitionBy(KEY, CHUNK).orderBy(*(order or bike_order()))


def with_previous(
    t: DataFrame,
    columns: dict[str, str],
    key: str = "bike_id",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    keep_internal: bool = False,
    order: list[Column] | None = None,
    order_key: Column | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Attach values of the previous row in series order: ``{new_name: source_column}``.

    The order defaults to bike order; a custom ``order`` needs the matching ``order_key``
    struct (NULL smallest) and must sort by ``time_col`` first. The first row of a series
    gets NULLs. A NULL in the previous row is passed on, never skipped.
    """
    seq = ordered_series(t, key, order=order, chunk_seconds=chunk_seconds, time_col=time_col)
    w = _chunk_window(order)
    whole_chunk = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seq = seq.withColumn("_chunk_rows", F.count(F.lit(1)).over(whole_chunk))
    for new, src in columns.items():
        seq = seq.withColumn(f"_lag_{new}", F.lag(F.col(src)).over(w))

    # The last row of every chunk comes from the same windowed rows, so both branches read one
    # shuffle. The tail keeps every input column, which keeps the two scans identical and
    # lets Spark reuse the first one's exchange.
    tail = F.struct(*[F.col(src).alias(new) for new, src in columns.items()], *[F.col(c).alias(f"_all_{c}") for c in t.columns])
    tails = seq.where(F.col(POS) == F.col("_chunk_rows")).select(KEY, CHUNK, tail.alias("_tail"))
    before = tails.select(
        KEY, CHUNK, F.lag("_tail").over(Window.partitionBy(KEY).orderBy(CHUNK)).alias("_before")
    )
    joined = seq.join(before, [KEY, CHUNK], "left")
    out = joined.select(
        *[c for c in seq.columns if not c.startswith("_lag_") and c != "_chunk_rows"],
        *[
            F.when(F.col(POS) == 1, F.col(f"_before.{new}")).otherwise(F.col(f"_lag_{new}")).alias(new)
            for new in columns
        ],
    )
    return out if keep_internal else out.drop(KEY, CHUNK, POS)


def fill_forward(seq: DataFrame, value: str, name: str, order: list[Column] | None = None) -> DataFrame:
    """For a frame from :func:`ordered_series`, add ``name``: the last non-NULL ``value`` at or
    before each row of the series (NULL when there is none yet)."""
    w = _chunk_window(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = seq.withColumn("_ff_inner", F.last(F.col(value), ignorenulls=True).over(w))
    tails = inner.groupBy(KEY, CHUNK).agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(POS))).alias("_ff_tail"))
    carried = tails.select(
        KEY,
        CHUNK,
        F.last("_ff_tail", ignorenulls=True)
        .over(Window.partitionBy(KEY).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_ff_carry"),
    )
    return (
        inner.join(carried, [KEY, CHUNK], "left")
        .withColumn(name, F.coalesce(F.col("_ff_inner"), F.col("_ff_carry")))
        .drop("_ff_inner", "_ff_carry")
    )


def previous_reading(t: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each telemetry row with ``prev_range`` and ``prev_ts`` of its predecessor in bike order."""
    out = with_previous(t.select(*TELEMETRY_COLUMNS), {"prev_range": "range_m", "prev_ts": "ts"}, chunk_seconds=chunk_seconds)
    return out.select(*TELEMETRY_COLUMNS, "prev_range", "prev_ts")


def latest_per_bike(t: DataFrame) -> DataFrame:
    """Exactly one whole row per vehicle: the last in bike order (greatest ``ts``).

    A struct maximum per key is an ordinary aggregate, so it combines partially on the map
    side and a vehicle with very many rows costs no more than any other.
    """
    best = t.groupBy(series_key("bike_id").alias(KEY)).agg(F.max(F.struct(bike_order_key().alias("k"), "bike_id")).alias("_best"))
    return best.select("_best.bike_id", *reading_of("_best.k"))


def fleet_state_as_of(t: DataFrame, at) -> DataFrame:
    """Each vehicle's latest reading at or before ``at``; later readings play no part."""
    from fleetscope.functions.time import timestamp_literal

    return latest_per_bike(t.where(F.col("ts") <= timestamp_literal(at)))


def bike_report_sessions(t: DataFrame, gap_seconds: int = 3600, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Split each vehicle's reports into sessions separated by silences longer than ``gap``."""
    rows = t.where(F.col("bike_id").isNotNull() & F.col("ts").isNotNull()).select(*TELEMETRY_COLUMNS)
    prev = with_previous(rows, {"_prev_ts": "ts"}, chunk_seconds=chunk_seconds, keep_internal=True)
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col("_prev_ts").isNull()
            | ((F.unix_micros("ts") - F.unix_micros("_prev_ts")) > F.lit(gap_seconds * 1_000_000)),
            F.col("ts"),
        ),
    )
    filled = fill_forward(starts, "_start", "session_start")
    return filled.groupBy("bike_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("readings")
    ).select("bike_id", "session_start", "session_end", "readings")


# Reference SQL (DuckDB) for the bike order, as a window specification.
BIKE_ORDER_SQL = (
    "PARTITION BY bike_id ORDER BY ts ASC NULLS FIRST, range_m DESC NULLS LAST, "
    "lon ASC NULLS FIRST, lat ASC NULLS FIRST, station_id ASC NULLS FIRST"
)

# The last reading of every vehicle: the exact reverse of bike order.
LATEST_ORDER_SQL = (
    "PARTITION BY bike_id ORDER BY ts DESC NULLS LAST, range_m ASC NULLS FIRST, "
    "lon DESC NULLS LAST, lat DESC NULLS LAST, station_id DESC NULLS LAST"
)

LATEST_PER_BIKE_SQL = f"""
SELECT bike_id, ts, range_m, lon, lat, station_id FROM (
  SELECT t.*, row_number() OVER (
{LATEST_ORDER_SQL}) AS rn
  FROM ({TO_TELEMETRY_SQL}) t) x
WHERE rn = 1
"""


FLEET_STATE_AS_OF_SQL = f"""
SELECT bike_id, ts, range_m, lon, lat, station_id FROM (
  SELECT t.*, row_number() OVER ({LATEST_ORDER_SQL}) AS rn
  FROM ({TO_TELEMETRY_SQL}) t WHERE ts <= TIMESTAMP '2026-02-09 12:00:00') x
WHERE rn = 1
"""

BIKE_REPORT_SESSIONS_SQL = f"""
WITH p AS (
  SELECT bike_id, ts, lag(ts) OVER ({BIKE_ORDER_SQL}) AS prev_ts,
         row_number() OVER ({BIKE_ORDER_SQL}) AS rn
  FROM ({TO_TELEMETRY_SQL}) t WHERE bike_id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT p.*, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 3600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY bike_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS session
  FROM p)
SELECT bike_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings
FROM s GROUP BY bike_id, session
"""
