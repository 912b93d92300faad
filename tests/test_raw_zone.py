"""Landing fetched documents in the raw zone and reading them back."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import feeds
from fleetscope.plans.refresh import ingest_problems, ingest_snapshots, load_archive
from fleetscope.sources import raw_zone

# Made-up feed documents for the tests.
GOOD = '{"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": {"type": "Point", "coordinates": [-6.26, 53.35]}, "properties": {"bike_id": 6000, "last_updated_dt": "2026-02-02T10:00:00Z", "current_range_meters": 44000.5, "station_id": "stn-0001", "firmware": "1.2"}}]}'
PRETTY = '{\n  "features": [\n    {"geometry": {"coordinates": [-6.1]},\n     "properties": {"bike_id": "sc1", "current_range_meters": 100}}\n  ]\n}'
EMPTY = '{"features": []}'
TRUNCATED = '{"features": [{"geometry": {"coordinates": [-6.26, 53'
ERROR_BODY = '{"error": "rate limited"}'

ROWS = [
    (1, "f", "2026-02-02 10:00:05", 200, GOOD),
    (2, "f", "2026-02-02 10:00:40", 200, PRETTY),      # later fetch in the same minute wins
    (3, "f", "2026-02-02 10:01:10", 429, ERROR_BODY),  # failed fetch: not stored
    (4, "f", "2026-02-02 10:02:00", 200, EMPTY),
    (5, "f", "2026-02-02 10:03:00", 503, ERROR_BODY),
    (6, "f", "2026-02-03 00:04:59", 200, TRUNCATED),
    (7, "f", "2026-02-02 10:02:00", 200, GOOD),        # same time as 4, greater id wins
]
DDL = "snapshot_id long, feed_id string, fetched_at string, http_status int, payload string"


@pytest.fixture()
def snapshots(spark):
    return spark.createDataFrame(ROWS, DDL).withColumn("fetched_at", F.to_timestamp("fetched_at"))


def _files(root):
    return sorted(glob.glob(f"{root}/dt=*/hhmm=*/*.gz"))


def test_land_one_file_per_minute_and_replays(spark, snapshots):
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    raw_zone.land_raw_snapshots(snapshots, root)
    files = _files(root)
    assert [os.path.relpath(f, root).split("/part")[0] for f in files] == [
        "dt=2026-02-02/hhmm=1000", "dt=2026-02-02/hhmm=1002", "dt=2026-02-03/hhmm=0004",
    ]
    stored = {r.minute.strftime("%H%M"): r.payload for r in raw_zone.read_raw_payloads(spark, root).collect()}
    assert stored == {"1000": PRETTY, "1002": GOOD, "0004": TRUNCATED}
    # The stored bytes are the payload plus the writer's final line separator.
    assert gzip.open(files[0]).read().decode() == PRETTY + "\n"
    # Landing again, and landing a superset, keeps one file per minute.
    raw_zone.land_raw_snapshots(snapshots, root)
    raw_zone.land_raw_snapshots(snapshots.union(snapshots), root)
    assert len(_files(root)) == 3


def test_many_small_documents_are_written_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    rows = [(i, "f", f"2026-02-{2 + i // 12:02} 10:{i % 12:02}:05", 200, GOOD) for i in range(48)]
    raw_zone.land_raw_snapshots(spark.createDataFrame(rows, DDL).withColumn("fetched_at", F.to_timestamp("fetched_at")), root)
    files = _files(root)
    lists = glob.glob(f"{root}/_landed/fetches/dt=*/*.parquet")
    assert len(files) == 48 and len(lists) == 4
    for written in (files, lists):
        assert len({os.path.basename(f).split("-")[1] for f in written}) > 1


def test_read_declared_schema_and_corrupt_rows(spark, snapshots):
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    raw_zone.land_raw_snapshots(snapshots, root)
    raw = {r.minute.strftime("%H%M"): r for r in raw_zone.read_raw_snapshots(spark, root).collect()}
    assert raw["0004"].features is None and raw["0004"].corrupt_record.startswith('{"features"')
    assert raw["1002"].features[0].properties.bike_id == "6000"
    assert raw["1002"].features[0].properties.current_range_meters == 44000.5
    assert raw["1000"].features[0].geometry.coordinates == [-6.1]
    assert all(r.corrupt_record is None for k, r in raw.items() if k != "0004")
    feats = raw_zone.explode_features(raw_zone.read_raw_snapshots(spark, root))
    assert feats.count() == 2
    with pytest.raises(Exception):
        raw_zone.read_raw_snapshots(spark, root, mode="FAILFAST").collect()


def test_empty_features_give_no_rows(spark):
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    rows = spark.createDataFrame([(1, "f", "2026-02-02 10:00:00", 200, EMPTY)], DDL).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    raw_zone.land_raw_snapshots(rows, root)
    assert raw_zone.explode_features(raw_zone.read_raw_snapshots(spark, root)).count() == 0


def test_snapshot_problems(spark, snapshots):
    got = {r.snapshot_id: r.problem for r in feeds.snapshot_problems(snapshots).collect()}
    assert got == {1: "superseded", 3: "failed_fetch", 4: "superseded", 5: "failed_fetch", 6: "corrupt"}
    only_empty = snapshots.where(F.col("snapshot_id") == 4)
    assert [r.problem for r in feeds.snapshot_problems(only_empty).collect()] == ["no_features"]


def test_ingest_is_replay_safe(spark, snapshots):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest_snapshots(spark, snapshots, f"{out}/raw", f"{out}/history").count()
    again = ingest_snapshots(spark, snapshots, f"{out}/raw", f"{out}/history").count()
    assert first == again == 2


def _fetch(spark, snapshot_id, at, payload):
    return spark.createDataFrame([(snapshot_id, "f", at, 200, payload)], DDL).withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_an_earlier_or_repeated_fetch_leaves_the_minute_alone(spark):
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    raw_zone.land_raw_snapshots(_fetch(spark, 5, "2026-02-02 10:00:40", PRETTY + "\n"), root)
    files = _files(root)
    raw_zone.land_raw_snapshots(_fetch(spark, 5, "2026-02-02 10:00:40", PRETTY + "\n"), root)
    raw_zone.land_raw_snapshots(_fetch(spark, 4, "2026-02-02 10:00:10", GOOD), root)
    assert _files(root) == files
    assert raw_zone.read_raw_payloads(spark, root).first().payload == PRETTY + "\n"
    raw_zone.land_raw_snapshots(_fetch(spark, 6, "2026-02-02 10:00:40", GOOD), root)
    assert [r.payload for r in raw_zone.read_raw_payloads(spark, root).collect()] == [GOOD]


def test_a_wrong_number_spoils_only_its_field(spark):
    odd = GOOD.replace("44000.5", '"unknown"')
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    raw_zone.land_raw_snapshots(_fetch(spark, 1, "2026-02-02 10:00:05", odd), root)
    raw = raw_zone.read_raw_snapshots(spark, root)
    row = raw.first()
    assert row.corrupt_record is None and row.features[0].properties.current_range_meters is None
    assert row.features[0].properties.bike_id == "6000"
    assert raw.where("corrupt_record IS NOT NULL").count() == 0 and feeds.snapshot_summary(raw).count() == 1


def test_text_around_a_document_makes_it_corrupt(spark):
    valid = [GOOD, PRETTY, GOOD + " \n", "[]", "3", '{"features": 5}']
    broken = [GOOD + " trailing words", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "}", GOOD + "] x", GOOD + ',"a": 1', "{'features': []}", "", " ", TRUNCATED]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(valid + broken)], "i int, payload string")
    got = {r.i: r.c for r in docs.select("i", raw_zone.parse_document(F.col("payload"))["corrupt_record"].alias("c")).collect()}
    assert [got[i] for i in range(len(got))] == [None] * len(valid) + broken


def test_landing_reads_only_the_listed_fetches_of_its_days(spark):
    root = tempfile.mkdtemp(prefix="zone-") + "/raw"
    for day in (2, 3, 4):
        raw_zone.land_raw_snapshots(_fetch(spark, day, f"2026-02-0{day} 10:00:05", GOOD), root)
    for name in glob.glob(f"{root}/_landed/fetches/dt=2026-02-04/*.parquet"):
        with open(name, "wb") as f:
            f.write(b"unreadable")
    raw_zone.land_raw_snapshots(_fetch(spark, 9, "2026-02-03 10:00:50", PRETTY), root)
    assert sorted(r.payload for r in raw_zone.read_raw_payloads(spark, root).collect()) == sorted([GOOD, PRETTY, GOOD])
    with pytest.raises(Exception):
        raw_zone.land_raw_snapshots(_fetch(spark, 9, "2026-02-04 10:00:50", PRETTY), root)


def test_an_archive_of_dated_folders_loads_once(spark, tmp_path):
    folder = tmp_path / "2026" / "02" / "03" / "04"
    folder.mkdir(parents=True)
    for minute, text in (("05", PRETTY), ("06", GOOD), ("07", TRUNCATED)):
        (folder / f"{minute}.json.gz").write_bytes(gzip.compress(text.encode()))
    history = str(tmp_path / "history")
    for path in (f"{tmp_path}/2026", str(folder / "06.json.gz")):
        assert sorted(r.minute.strftime("%d %H:%M") for r in load_archive(spark, path, history).collect()) == ["03 04:05", "03 04:06"]
    assert ingest_problems(spark, history).count() == 1
