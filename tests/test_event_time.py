"""Report-time text shapes: what parses, to which UTC instant, and what is NULL."""

from __future__ import annotations

import datetime as dt

from fleetscope.functions.time import parse_event_time

CASES = [
    ("2026-02-02T17:23:25Z", dt.datetime(2026, 2, 2, 17, 23, 25)),
    ("2026-02-02T17:23:25.990Z", dt.datetime(2026, 2, 2, 17, 23, 25, 990000)),
    ("2026-02-02T17:23:25+00:00", dt.datetime(2026, 2, 2, 17, 23, 25)),
    ("2026-02-02T18:23:25+01:00", dt.datetime(2026, 2, 2, 17, 23, 25)),
    ("2026-02-02T12:23:25-05:00", dt.datetime(2026, 2, 2, 17, 23, 25)),
    ("2026-02-02 17:23:25", dt.datetime(2026, 2, 2, 17, 23, 25)),
    ("2026-02-02T17:23:25", dt.datetime(2026, 2, 2, 17, 23, 25)),
    ("1770053005", None),
    ("N/A", None),
    ("unknown", None),
    ("", None),
    ("2026-13-45T99:99:99Z", None),
    ("2026-02-30T10:00:00Z", None),
    ("2026-02-02", None),
    ("2026-02-02T17:23", None),
    (None, None),
]


def test_event_time_shapes(spark):
    df = spark.createDataFrame([(text,) for text, _ in CASES], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [want for _, want in CASES]
