"""Composable DataFrame operators over telemetry, snapshots, stations and the registry."""
