"""Late and oddly ended inputs count like any others."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from fleetscope.functions.time import parse_event_time
from tests.conftest import spark


def test_a_time_followed_by_a_line_break_is_not_a_time(spark):
    times = spark.createDataFrame([("2026-02-03T04:05:06Z",), ("2026-02-03T04:05:06Z\n",)], "t string")
    assert [r.ts is None for r in times.select(parse_event_time(F.col("t")).alias("ts")).collect()] == [False, True]
