"""Ready-to-run queries: each reads the fleet tables below a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet tables
``readings``, ``feed_snapshots``, ``vehicles`` and ``stations``. Times are UTC; analyses that
depend on the current time use the fixed ``AS_OF`` below so results are reproducible. Jobs
that store data write below a new folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import battery, docks, feeds, graph, registry, runs, serving, series, states, stations, telemetry, trips
from fleetscope.plans import history as hist
from fleetscope.plans import changes, refresh
from fleetscope.session import new_work_dir, use_utc
from fleetscope.sources import raw_zone
from fleetscope.sources.tables import TELEMETRY_COLUMNS, read_input, read_table, replace_table

# The reporting time used by time-relative analyses, the start of the reporting period before it,
# and the point-in-time for fleet state.
AS_OF = "2026-02-16 00:00:00"
PERIOD_START = "2026-02-02 00:00:00"
STATE_AT = "2026-02-09 12:00:00"
K = 15
# The refresh before the reporting time, whose result tables are brought up to date.
LAST_REFRESH = "2026-02-15 00:00:00"
# Readings of one arriving file, about, where there are many.
ARRIVAL_ROWS = 4_000_000


def _t(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return telemetry.to_telemetry(read_input(spark, tables_dir, "readings"))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, tables_dir, "readings")


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, tables_dir, "feed_snapshots")


def readings_source(tables_dir: str) -> str:
    """The readings table as a path pattern a file stream can follow."""
    return f"{tables_dir.rstrip('/')}/readings*.parquet"


# ---- Telemetry and its quality ----

def to_telemetry(spark, tables_dir):
    """The six-column telemetry table: one row per reading, nothing dropped."""
    return _t(spark, tables_dir)


def validate_readings(spark, tables_dir):
    """Write clean rows and the quarantine to tables, and return the quarantine read back."""
    clean, quarantine = telemetry.validate_readings(_readings(spark, tables_dir))
    out = new_work_dir(spark, "validated")
    replace_table(clean, f"{out}/telemetry")
    replace_table(quarantine, f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine")


def dedupe_readings(spark, tables_dir):
    """One row per distinct telemetry row with its number of copies."""
    return telemetry.dedupe_readings(_t(spark, tables_dir))


def late_and_future_readings(spark, tables_dir):
    """Readings dated after their fetch, or more than an hour before it."""
    return telemetry.late_and_future_readings(_readings(spark, tables_dir), late_after_s=3600)


# ---- Series ----

def previous_reading(spark, tables_dir):
    """Every reading with its vehicle's previous range and time."""
    return series.previous_reading(_t(spark, tables_dir))


def latest_per_bike(spark, tables_dir):
    """Each vehicle's most recent reading."""
    return series.latest_per_bike(_t(spark, tables_dir))


def fleet_state_as_of(spark, tables_dir):
    """Each vehicle's latest reading at or before a fixed moment."""
    return series.fleet_state_as_of(_t(spark, tables_dir), STATE_AT)


def bike_report_sessions(spark, tables_dir):
    """Each vehicle's reports split at silences longer than an hour."""
    return series.bike_report_sessions(_t(spark, tables_dir), gap_seconds=3600)


# ---- Battery ----

def discharge_events(spark, tables_dir):
    """Consecutive readings where range fell and time advanced."""
    return battery.discharge_events(_t(spark, tables_dir))


def hourly_decay(spark, tables_dir):
    """Fleet-wide mean discharge per event, per UTC hour."""
    return battery.hourly_decay(_t(spark, tables_dir))


def decay_rollup(spark, tables_dir):
    """Mean discharge per bucket of 15 minutes, an hour, six hours and a day."""
    return battery.decay_rollup(_t(spark, tables_dir))


def hourly_decay_per_hour(spark, tables_dir):
    """Fleet-wide mean discharge rate per hour of elapsed time, per UTC hour."""
    return battery.hourly_decay(_t(spark, tables_dir), per_hour=True)


def low_range_alerts(spark, tables_dir):
    """Every reading below 5% of a 45 km full range."""
    return battery.low_range_alerts(_t(spark, tables_dir))


def latest_low_range_alerts(spark, tables_dir):
    """Vehicles whose latest reading is below the low-range limit."""
    return battery.latest_low_range_alerts(_t(spark, tables_dir))


def ghost_bikes(spark, tables_dir):
    """Vehicles whose latest reading is more than six hours old."""
    return battery.ghost_bikes(_t(spark, tables_dir), AS_OF)


def trailing_window(spark, tables_dir):
    """Readings from the 24 hours before the reporting time, and later."""
    return battery.trailing_window(_t(spark, tables_dir), AS_OF)


def battery_swaps(spark, tables_dir):
    """Consecutive readings where range rose: swaps and charges."""
    return battery.battery_swaps(_t(spark, tables_dir))


def bike_daily_discharge(spark, tables_dir):
    """Discharge events, metres and percent used per vehicle and day."""
    return battery.bike_daily_discharge(_t(spark, tables_dir))


def decay_by_vehicle_type(spark, tables_dir):
    """Mean discharge per event per registered vehicle type and day."""
    return battery.decay_by_vehicle_type(_t(spark, tables_dir), read_input(spark, tables_dir, "vehicles"))


def abnormal_discharge_bikes(spark, tables_dir):
    """Vehicles discharging more than three deviations above the fleet."""
    return battery.abnormal_discharge_bikes(_t(spark, tables_dir))


def depletion_eta(spark, tables_dir):
    """Hours until each vehicle reaches the low-range limit at its recent rate."""
    return battery.depletion_eta(_t(spark, tables_dir), AS_OF)


def daily_fleet_kpis(spark, tables_dir):
    """Readings, vehicles, alerts, discharge events and mean decay per day."""
    return battery.daily_fleet_kpis(_t(spark, tables_dir))


def hourly_range_quantiles_approx(spark, tables_dir):
    """Approximate 10th, 50th and 90th range percentiles per hour."""
    return runs.hourly_range_quantiles_approx(_t(spark, tables_dir))


# ---- Cells ----


# ---- Stations ----

def station_crowding(spark, tables_dir):
    """Readings per station."""
    return stations.station_crowding(_t(spark, tables_dir))


def station_activity(spark, tables_dir):
    """Distinct vehicles and readings per station in the last 24 hours."""
    return stations.station_activity(_t(spark, tables_dir), AS_OF)


def station_activity_approx(spark, tables_dir):
    """As station_activity, with HyperLogLog distinct counts."""
    return stations.station_activity_approx(_t(spark, tables_dir), AS_OF)


def station_churn(spark, tables_dir):
    """24-hour distinct vehicles against all readings per active station."""
    return stations.station_churn(_t(spark, tables_dir), AS_OF)


def station_churn_pct(spark, tables_dir):
    """Station churn with the churn percentage."""
    return stations.with_churn_pct(stations.station_churn(_t(spark, tables_dir), AS_OF))


def station_occupancy_latest(spark, tables_dir):
    """Vehicles whose latest reading is at each station."""
    return stations.station_occupancy_latest(_t(spark, tables_dir))


def station_fill_status(spark, tables_dir):
    """Current occupancy against capacity: empty, full or ok."""
    return stations.station_fill_status(_t(spark, tables_dir), read_input(spark, tables_dir, "stations"))


def station_visits(spark, tables_dir):
    """Each uninterrupted stay of a vehicle at one station."""
    return stations.station_visits(_t(spark, tables_dir))


def station_service_levels(spark, tables_dir):
    """Hours each docking station stood empty or full in two weeks, and its peak."""
    visits = stations.station_visits(_t(spark, tables_dir))
    return docks.station_service_levels(visits, read_input(spark, tables_dir, "stations"), PERIOD_START, AS_OF)


def station_rebalancing_needs(spark, tables_dir):
    """Stations expected to be empty or full within six hours, with vehicles to bring or take."""
    stations_ = read_input(spark, tables_dir, "stations")
    return docks.station_rebalancing_needs(_readings(spark, tables_dir), _t(spark, tables_dir), stations_, AS_OF)


def station_flows(spark, tables_dir):
    """Moves between different stations, with moving vehicles."""
    return stations.station_flows(_t(spark, tables_dir))


def station_flow_rank(spark, tables_dir):
    """PageRank of stations in the network of moves."""
    return graph.station_flow_rank(stations.station_flows(_t(spark, tables_dir)))


def station_flow_components(spark, tables_dir):
    """Connected groups of stations linked by moves."""
    return graph.station_flow_components(stations.station_flows(_t(spark, tables_dir)))


# ---- Snapshots (runs) ----

def fetch_gaps(spark, tables_dir):
    """Consecutive snapshots more than twice the 20-minute interval apart."""
    return runs.fetch_gaps(_readings(spark, tables_dir), expected_interval_s=20 * 60)


def inferred_trips(spark, tables_dir):
    """Trips inferred from vehicles missing from snapshots in between."""
    return runs.inferred_trips(_readings(spark, tables_dir))


def trip_ledger(spark, tables_dir):
    """Store every inferred trip with its ends, distance and range used; read the table back."""
    out = new_work_dir(spark, "trips")
    replace_table(trips.trip_ledger(_readings(spark, tables_dir)), out)
    return read_table(spark, out)


def od_release(spark, tables_dir):
    """Trips between areas for publication, journeys of under five vehicles merged."""
    return trips.od_release(trips.trip_ledger(_readings(spark, tables_dir)))


def area_turnover(spark, tables_dir):
    """How soon vehicles parked in each hexagon cell are ridden again."""
    return trips.area_turnover(_readings(spark, tables_dir))


def vehicle_state_history(spark, tables_dir):
    """Periods of unchanged station and flags per vehicle."""
    return states.vehicle_state_history(_readings(spark, tables_dir))


def idle_vehicles(spark, tables_dir):
    """Vehicles that have not moved for a day, by position."""
    return states.idle_vehicles(_t(spark, tables_dir), AS_OF)


def trips_by_hour(spark, tables_dir):
    """Inferred trips started per hour."""
    return runs.trips_by_hour(_readings(spark, tables_dir))


def bike_utilisation(spark, tables_dir):
    """Share of snapshots since first listing in which each vehicle was away."""
    return runs.bike_utilisation(_readings(spark, tables_dir))


def fleet_availability_series(spark, tables_dir):
    """Vehicles listed, reserved, disabled and available per snapshot."""
    return runs.fleet_availability_series(_readings(spark, tables_dir))


def station_occupancy_series(spark, tables_dir):
    """Vehicles listed at each station in every snapshot."""
    return runs.station_occupancy_series(_readings(spark, tables_dir))


def repeated_runs_report(spark, tables_dir):
    """Runs holding repeated rows."""
    return runs.repeated_runs_report(_readings(spark, tables_dir))


def staleness_quantiles_approx(spark, tables_dir):
    """Approximate median and 95th percentile reading age per snapshot."""
    return runs.staleness_quantiles_approx(_readings(spark, tables_dir))


# ---- Registry ----

def unregistered_vehicles(spark, tables_dir):
    """Feed vehicle ids the registry does not know."""
    return registry.unregistered_vehicles(_readings(spark, tables_dir), read_input(spark, tables_dir, "vehicles"))


def unseen_registered_vehicles(spark, tables_dir):
    """Registered vehicles never seen in the readings."""
    return registry.unseen_registered_vehicles(read_input(spark, tables_dir, "vehicles"), _readings(spark, tables_dir))


def retired_but_reporting(spark, tables_dir):
    """Retired vehicles still listed after retirement."""
    return registry.retired_but_reporting(_readings(spark, tables_dir), read_input(spark, tables_dir, "vehicles"))


def conformed_telemetry(spark, tables_dir):
    """Telemetry with vehicle and station ids as the registries write them."""
    return registry.conformed_telemetry(_readings(spark, tables_dir), read_input(spark, tables_dir, "vehicles"), read_input(spark, tables_dir, "stations"))


def range_above_full_battery(spark, tables_dir):
    """Readings reporting more range than the vehicle's full battery."""
    return registry.range_above_full_battery(_readings(spark, tables_dir), read_input(spark, tables_dir, "vehicles"))


def low_range_alerts_by_type(spark, tables_dir):
    """Low-range alerts against each vehicle's own full range."""
    return registry.low_range_alerts_by_type(_readings(spark, tables_dir), read_input(spark, tables_dir, "vehicles"))


# ---- Serving ----

def top_crowded_stations(spark, tables_dir):
    """The 15 stations with the most readings."""
    return serving.top_crowded_stations(stations.station_crowding(_t(spark, tables_dir)), K)


def top_full_stations(spark, tables_dir):
    """The 15 stations with the highest share of docks filled."""
    occ = stations.station_occupancy_latest(_t(spark, tables_dir))
    return serving.top_full_stations(occ, read_input(spark, tables_dir, "stations"), K)


def latest_snapshot_crowding(spark, tables_dir):
    """Store the newest snapshot's crowding table, then rank its 15 fullest stations."""
    out = new_work_dir(spark, "snapshot-crowding")
    replace_table(runs.latest_snapshot_crowding(_readings(spark, tables_dir), read_input(spark, tables_dir, "stations")), out)
    return serving.top_stored_crowding(read_table(spark, out), K)


def dispatch_queue(spark, tables_dir):
    """Vehicles due for a battery swap within a day, most urgent first."""
    return serving.dispatch_queue(_t(spark, tables_dir), AS_OF)


def top_churn_stations(spark, tables_dir):
    """The 15 stations with the highest 24-hour churn percentage."""
    return serving.top_churn_stations(stations.with_churn_pct(stations.station_churn(_t(spark, tables_dir), AS_OF)), K)


def alert_feed(spark, tables_dir):
    """All low-range alerts, newest first, numbered."""
    return serving.alert_feed(battery.low_range_alerts(_t(spark, tables_dir)))


def ghost_feed(spark, tables_dir):
    """All ghost vehicles, most recently seen first, numbered."""
    return serving.ghost_feed(battery.ghost_bikes(_t(spark, tables_dir), AS_OF))


def top_discharging_bikes(spark, tables_dir):
    """The 15 vehicles that used the most range."""
    return serving.top_discharging_bikes(battery.discharge_events(_t(spark, tables_dir)), K)


# ---- Feed documents and the raw zone ----

def snapshot_problems(spark, tables_dir):
    """Fetched documents ingestion cannot use, with the reason."""
    return feeds.snapshot_problems(_snapshots(spark, tables_dir))


def _landed(spark, tables_dir) -> str:
    root = new_work_dir(spark, "raw-zone")
    raw_zone.land_raw_snapshots(_snapshots(spark, tables_dir), root)
    return root


def land_raw_snapshots(spark, tables_dir):
    """Land successful fetches, one gzip file per minute; read them back."""
    return raw_zone.read_raw_payloads(spark, _landed(spark, tables_dir))


def read_raw_snapshots(spark, tables_dir):
    """Land, then scan the raw zone with the declared document schema."""
    return raw_zone.read_raw_snapshots(spark, _landed(spark, tables_dir))


def explode_features(spark, tables_dir):
    """One row per feature of every parseable stored document."""
    return raw_zone.explode_features(raw_zone.read_raw_snapshots(spark, _landed(spark, tables_dir)))


def snapshot_summary(spark, tables_dir):
    """Features, vehicles, bad times and missing points per stored document."""
    return feeds.snapshot_summary(raw_zone.read_raw_snapshots(spark, _landed(spark, tables_dir)))


def feed_schema_drift(spark, tables_dir):
    """Properties that stored documents carried, by JSON type and time."""
    return feeds.feed_schema_drift(raw_zone.read_raw_payloads(spark, _landed(spark, tables_dir)))


def ingest_snapshots(spark, tables_dir):
    """Land, parse and append fetched documents to a history; read it back."""
    out = new_work_dir(spark, "ingest")
    return refresh.ingest_snapshots(spark, _snapshots(spark, tables_dir), f"{out}/raw", f"{out}/history")


# ---- History and result tables ----

def append_history(spark, tables_dir):
    """Append the telemetry to a new history twice; every row comes back twice."""
    out = new_work_dir(spark, "history")
    t = _t(spark, tables_dir)
    hist.append_history(t, out)
    hist.append_history(t, out)
    return read_table(spark, out)


def result_table_round_trip(spark, tables_dir):
    """Replace a crowding table twice and read it back without store columns."""
    out = new_work_dir(spark, "station-crowding")
    crowding = stations.station_crowding(_t(spark, tables_dir))
    replace_table(crowding, out)
    replace_table(crowding, out)
    return read_table(spark, out)


def partition_history_by_day(spark, tables_dir):
    """Store the mapped readings by UTC fetch day and read them back."""
    out = new_work_dir(spark, "history-by-day")
    hist.write_history_by_day(_readings(spark, tables_dir), out)
    return hist.read_history(spark, out)


def history_retention(spark, tables_dir):
    """Store by day, then delete rows fetched more than seven days before the reporting time."""
    out = new_work_dir(spark, "history-retention")
    hist.write_history_by_day(_readings(spark, tables_dir), out)
    return hist.apply_retention(spark, out, AS_OF, retention_s=7 * 86400)


def refresh_result_tables(spark, tables_dir):
    """Append the readings to a history and rebuild the six result tables."""
    out = new_work_dir(spark, "refresh")
    return refresh.refresh_result_tables(spark, _t(spark, tables_dir), out, AS_OF, batch_id=0, scope="history")


def serving_table_changes(spark, tables_dir):
    """Bring the result tables of the day before up to date through their changed rows."""
    return changes.send_changes(spark, _readings(spark, tables_dir), new_work_dir(spark, "changes"), LAST_REFRESH, AS_OF)


def snapshot_refresh_run(spark, tables_dir):
    """Land the newest fetch and rebuild the six tables from it alone."""
    out = new_work_dir(spark, "snapshot-run")
    return refresh.snapshot_refresh_run(spark, _snapshots(spark, tables_dir), out, AS_OF)


# ---- Streams over arriving reading files ----


# ---- Models ----
