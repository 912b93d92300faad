"""fleetscope: Spark-native analytics for shared scooter and bike fleet telemetry.

The package turns GeoJSON fleet snapshots (or an already flattened reading table) into a
six-column telemetry table and offers composable ``DataFrame -> DataFrame`` operators over it:
battery discharge, hexagon demand maps, low-range alerts, vehicles that stopped reporting,
station crowding and churn, inferred trips, station flows and the rankings served to a
dashboard. Batch jobs in :mod:`fleetscope.plans` and streaming jobs in
:mod:`fleetscope.streaming` write the result tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
