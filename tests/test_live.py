"""Long-running queries on a live landing folder: files added while the query runs."""

from __future__ import annotations

import datetime as dt
import json

from geopulse.plans import streams
from geopulse.schemas import LINE_FEED
from geopulse.session import work_dir
from geopulse.streaming import live
from geopulse.streaming.running import window_records
from geopulse.streaming.sinks import FileTransport, SnapshotLog, read_batches

PREFIX = "09.14;0000AB12;35000001;1;2026-09-14T00:00:00;1789336800"


def _land(spark, folder, rows):
    # Made-up feed rows landing in the watched folder.
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_live_feed_and_log_follow_new_files(spark):
    root = work_dir(spark, "test-live")
    landing = f"{root}/landing"
    t0 = dt.datetime(2026, 9, 14, 12, 0, 0)
    _land(spark, landing, [(1, t0, f"{PREFIX};a;0"), (2, t0, f"{PREFIX};a;0"), (3, t0, "junk")])
    seed = spark.createDataFrame([("a;0", 10), ("z;0", 5)], "location string, count bigint")
    feed = live.start_live_location_feed(
        live.line_source(spark, landing), f"{root}/feed-ckpt", f"{root}/published", FileTransport(f"{root}/docs"), seed
    )
    log = live.start_location_log(live.line_source(spark, landing), f"{root}/log-ckpt", f"{root}/log")
    try:
        feed.processAllAvailable()
        log.processAllAvailable()
        _land(spark, landing, [(4, t0, f"{PREFIX};b;0"), (5, t0, f"{PREFIX};a;0")])
        feed.processAllAvailable()
        log.processAllAvailable()
    finally:
        feed.stop()
        log.stop()
    published = read_batches(spark, f"{root}/published", last_only=True)
    assert {r.location: r["count"] for r in published.collect()} == {"a;0": 13, "b;0": 1, "z;0": 5}
    docs = [json.loads(r.document) for r in read_batches(spark, f"{root}/docs").collect()]
    assert {d["count"] for d in docs} >= {12, 13}
    logged = SnapshotLog(spark, f"{root}/log").last_batch()
    assert {r.location: r["count"] for r in logged.collect()} == {"a;0": 3, "b;0": 1}


def test_live_feed_of_changed_locations(spark):
    root = work_dir(spark, "test-live-changed")
    landing, t0 = f"{root}/landing", dt.datetime(2026, 9, 14, 12, 0, 0)
    seed = spark.createDataFrame([("a;0", 10), ("z;0", 5)], "location string, count bigint")
    _land(spark, landing, [(1, t0, f"{PREFIX};a;0"), (2, t0, f"{PREFIX};b;0")])
    feed = live.start_live_location_feed(
        live.line_source(spark, landing), f"{root}/ckpt", f"{root}/published", FileTransport(f"{root}/docs"), seed,
        changed_only=True,
    )
    try:
        feed.processAllAvailable()
        _land(spark, landing, [(3, t0, f"{PREFIX};a;0")])
        feed.processAllAvailable()
    finally:
        feed.stop()
    rows = read_batches(spark, f"{root}/published").collect()
    assert sorted((r.batch_id, r.location, r["count"]) for r in rows) == [(0, "a;0", 11), (0, "b;0", 1), (1, "a;0", 12)]


def test_sent_lines_count_alike_from_any_files(spark):
    # Made-up records; one line a second fills six windows.
    tail = "1052.0;F;34.0;1;0;0;12.5;1.0"
    draws = [(i, f"{PREFIX};47.{i % 2};19.2;{tail}") for i in range(30)]
    results = []
    for files, per_batch in ((1, None), (8, 3)):
        frame = spark.createDataFrame(draws, "draw_id bigint, line string").repartition(files)
        got = streams.line_demographic_feed(spark, frame, work_dir(spark, "test-sent"), 1_000_000, per_batch)
        results.append(sorted((str(r.batch_start), r.lat, r["count"]) for r in got.collect()))
    assert results[0] == results[1] and len(results[0]) == 12
    assert {count for _, _, count in results[0]} == {2, 3}


def test_live_demographic_feed(spark):
    root = work_dir(spark, "test-live-demo")
    landing = f"{root}/landing"
    t0 = dt.datetime(2026, 9, 14, 12, 0, 1)
    record = f"{PREFIX};47.1;19.2;1052.0;F;34.0;1;0;0;12.5;1.0"
    _land(spark, landing, [(1, t0, record), (2, t0 + dt.timedelta(seconds=1), record), (3, t0 + dt.timedelta(seconds=5), record)])
    query = live.start_demographic_feed(
        live.line_source(spark, landing), f"{root}/ckpt", f"{root}/published", FileTransport(f"{root}/docs")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = sorted((str(r.batch_start), r["count"]) for r in read_batches(spark, f"{root}/published").collect())
    assert rows == [("2026-09-14 12:00:00", 2), ("2026-09-14 12:00:05", 1)]


def test_window_in_two_triggers_ends_with_its_full_count(spark):
    root = work_dir(spark, "test-live-window")
    t0 = dt.datetime(2026, 9, 14, 12, 0, 1)
    record = f"{PREFIX};47.1;19.2;1052.0;F;34.0;1;0;0;12.5;1.0"
    for start in (0, 3):  # the second run starts again from the checkpoint
        _land(spark, f"{root}/landing", [(start + i, t0, record) for i in range(3 if start == 0 else 1)])
        query = live.start_demographic_feed(
            live.line_source(spark, f"{root}/landing"), f"{root}/ckpt", f"{root}/published", FileTransport(f"{root}/docs")
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert [(r.lat, r["count"]) for r in window_records(spark, f"{root}/published").collect()] == [("47.1", 4)]
    docs = read_batches(spark, f"{root}/docs").orderBy("batch_id").collect()
    assert len({d.doc_id for d in docs}) == 1
    assert json.loads(docs[-1].document)["count"] == 4


def test_log_restarted_before_its_first_snapshot_keeps_its_generation(spark):
    root = work_dir(spark, "test-log-restart")
    log = SnapshotLog(spark, f"{root}/log")
    log.writer(log.open_for(f"{root}/old"))(spark.createDataFrame([("old", 9)], "location string, count bigint"), 0)
    assert log.open_for(f"{root}/new", overwrite=True) == 1  # stopped here, before any batch
    _land(spark, f"{root}/landing", [(i, dt.datetime(2026, 9, 14), f"{PREFIX};{p};0") for i, p in enumerate("aab")])
    blocked = spark.createDataFrame([("b;0", None)], "location string, note string")
    query = live.start_location_log(
        live.line_source(spark, f"{root}/landing"), f"{root}/new", f"{root}/log", overwrite=True, blocklist=blocked
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(r.generation, r.location, r["count"]) for r in spark.read.parquet(f"{root}/log").where("generation = 1").collect()] == [
        (1, "a;0", 2)
    ]
    assert [r.location for r in log.last_batch().collect()] == ["a;0"]


def test_empty_feed_publishes_the_seed(spark):
    data = work_dir(spark, "test-empty-feed")
    spark.createDataFrame([], LINE_FEED).write.parquet(f"{data}/event_feed.parquet")
    spark.createDataFrame([], LINE_FEED).write.parquet(f"{data}/enriched_feed.parquet")
    spark.createDataFrame([("a;0", 5)], "location string, count bigint").write.parquet(f"{data}/location_seed.parquet")
    assert [(r.location, r["count"]) for r in streams.live_location_feed(spark, data).collect()] == [("a;0", 5)]
    assert streams.count_snapshots(spark, data).count() == 0
    assert streams.demographic_feed(spark, data).count() == 0
