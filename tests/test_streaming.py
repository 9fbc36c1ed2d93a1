"""Streams over replayed batches: snapshots, restarts, replays, document ids and logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from geopulse.functions.time import utc_day
from geopulse.operators import counts as C
from geopulse.plans import queries as Q
from geopulse.plans import streams as T
from geopulse.session import work_dir
from geopulse.sources.tables import read_table
from geopulse.streaming import running as R
from geopulse.streaming.replay import ArrivalReplay, run_replayed
from geopulse.streaming.sinks import FileTransport, SnapshotLog, read_batches, write_batch

# Made-up lines on three arrival days; a location key is "<key>;0".
BATCHES = [["a", "a", "b"], ["a", "c"], ["b"]]
PREFIX = "09.14;0000AB12;35000001;1;2026-09-14T00:00:00;1789336800"


def _feed(spark):
    rows, line_id = [], 0
    for day, keys in enumerate(BATCHES):
        for key in keys:
            rows.append((line_id, dt.datetime(2026, 9, 14 + day, 12, 0, line_id), f"{PREFIX};{key};0"))
            line_id += 1
    # A day whose only line does not count still makes a batch.
    rows.append((line_id, dt.datetime(2026, 9, 17, 9, 0, 0), "header;b;c;d;e;f;latitude;longitude"))
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")


def _by_batch(rows):
    out = {}
    for r in rows:
        out.setdefault(str(r.batch_day), {})[r.location.split(";")[0]] = r["count"]
    return out


def _run(spark, writer_for, mode):
    root = work_dir(spark, "test-stream")
    replay = ArrivalReplay(spark, _feed(spark), utc_day("received_at"), f"{root}/replay")
    out = f"{root}/out"
    run_replayed(
        replay,
        lambda s: R.running_counts(s).writeStream.outputMode(mode).foreachBatch(writer_for(out)),
        f"{root}/checkpoint",
    )
    return out


def test_full_snapshots_across_restarts(spark):
    got = _by_batch(R.read_full_snapshots(spark, _run(spark, R.full_snapshot_writer, "complete")).collect())
    assert got == {
        "2026-09-14": {"a": 2, "b": 1},
        "2026-09-15": {"a": 3, "b": 1, "c": 1},
        "2026-09-16": {"a": 3, "b": 2, "c": 1},
        "2026-09-17": {"a": 3, "b": 2, "c": 1},
    }


def test_changed_only_snapshots(spark):
    got = _by_batch(spark.read.parquet(_run(spark, R.changed_writer, "update")).collect())
    assert got == {"2026-09-14": {"a": 2, "b": 1}, "2026-09-15": {"a": 3, "c": 1}, "2026-09-16": {"b": 2}}


def test_seeded_changed_snapshots_keep_seed_after_restart(spark):
    seed = spark.createDataFrame([("a;0", 10), ("z;0", 5)], "location string, count bigint")
    got = _by_batch(spark.read.parquet(_run(spark, lambda out: R.changed_writer(out, seed), "update")).collect())
    assert got == {"2026-09-14": {"a": 12, "b": 1}, "2026-09-15": {"a": 13, "c": 1}, "2026-09-16": {"b": 2}}


def test_per_batch_counts_reset(spark):
    got = {}
    for r in C.batch_location_counts(_feed(spark), seconds=86400).collect():
        got.setdefault(str(r.batch_start.date()), {})[r.location.split(";")[0]] = r["count"]
    assert got == {"2026-09-14": {"a": 2, "b": 1}, "2026-09-15": {"a": 1, "c": 1}, "2026-09-16": {"b": 1}}


def test_blocked_summary_is_not_cumulative(spark):
    blocklist = spark.createDataFrame([("a;0", None), ("a;0", "twice")], "location string, note string")
    rows = spark.read.parquet(_run(spark, lambda out: R.blocked_summary_writer(out, blocklist), "complete")).collect()
    got = {str(r.batch_day): (r.kept_locations, r.kept_total, r.excluded) for r in rows}
    assert got["2026-09-14"] == (1, 1, 2)
    assert got["2026-09-16"] == (2, 3, 3)


def test_upsert_table_versions(spark):
    out = _run(spark, lambda out: R.upsert_writer(spark, out), "update")
    table = {r.location.split(";")[0]: (r["count"], str(r.last_day)) for r in R.latest_version(spark, out).collect()}
    assert table == {"a": (3, "2026-09-15"), "b": (2, "2026-09-16"), "c": (1, "2026-09-15")}


def test_replayed_batch_rewrites_same_rows(spark):
    path = work_dir(spark, "test-replay")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "location string, count bigint")
    write_batch(df, path, 3)
    write_batch(df, path, 3)
    assert sorted(tuple(r) for r in read_batches(spark, path).collect()) == [("a", 1, 3), ("b", 2, 3)]


def test_document_ids_stable_across_replay(spark):
    root = work_dir(spark, "test-docs")
    transport = FileTransport(f"{root}/delivered")
    snapshot = spark.createDataFrame([("47.1;19.2", 2), ("nan;nan", 1)], "location string, count bigint")
    seed = spark.createDataFrame([("47.1;19.2", 10), ("z;0", 5)], "location string, count bigint")
    publish = R.live_feed_writer(f"{root}/published", transport, seed)
    publish(snapshot, 0)
    first = sorted(r.doc_id for r in read_batches(spark, f"{root}/delivered").collect())
    publish(snapshot, 0)
    delivered = read_batches(spark, f"{root}/delivered").collect()
    assert sorted(r.doc_id for r in delivered) == first and len(first) == 3
    docs = {json.loads(r.document)["location"]["lat"]: json.loads(r.document) for r in delivered}
    assert docs["47.1"]["count"] == 12 and docs["z"]["count"] == 5
    assert list(docs["nan"]) == ["location", "timestamp", "count"]
    publish(snapshot, 1)
    assert set(r.doc_id for r in read_batches(spark, f"{root}/delivered").filter("batch_id = 1").collect()).isdisjoint(first)


def test_snapshot_log_generations(spark):
    log = SnapshotLog(spark, work_dir(spark, "test-log"))
    assert log.open(resuming=False) == 0
    snapshot = spark.createDataFrame([("a", 1)], "location string, count bigint")
    log.writer(0)(snapshot, 0)
    assert log.open(resuming=True) == 0
    with pytest.raises(FileExistsError):
        log.open(resuming=False)
    assert log.open(resuming=False, overwrite=True) == 1
    log.writer(1)(snapshot.withColumn("count", F.lit(7).cast("bigint")), 0)
    assert [tuple(r)[-1:] for r in log.last_batch().select("count").collect()] == [(7,)]


def test_recoverable_log_equals_batch_counts(spark, odd_dir):
    got = T.recoverable_location_log(spark, odd_dir)
    assert got.columns == ["batch_id", "location", "count"]
    assert got.select("batch_id").distinct().count() == 1
    expected = Q.location_counts(spark, odd_dir)
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_live_feed_equals_seeded_counts(spark, odd_dir):
    got = T.live_location_feed(spark, odd_dir).collect()
    expected = {r.location: r["count"] for r in Q.seeded_counts(spark, odd_dir).collect()}
    assert {r.location: r["count"] for r in got} == expected
    for r in got:
        doc = json.loads(r.document)
        assert list(doc) == ["location", "timestamp", "count"]
        assert (doc["location"]["lat"], doc["location"]["lon"], doc["count"]) == (r.lat, r.lon, r["count"])


def test_demographic_feed_equals_window_counts(spark, odd_dir):
    got = T.demographic_feed(spark, odd_dir)
    expected = Q.batch_record_counts(spark, odd_dir)
    assert sorted((str(r.batch_start), r.record, r["count"]) for r in got.collect()) == sorted(
        (str(r.batch_start), r.record, r["count"]) for r in expected.collect()
    )
    doc = json.loads(got.first().document)
    assert list(doc) == ["location", "sex", "age", "timestamp", "count"]


def test_every_published_row_has_one_document(spark, odd_dir):
    sent = T.post_documents(spark, odd_dir).collect()
    assert len({(r.feed, r.batch_id, r.doc_id) for r in sent}) == len(sent)
    places = [r for r in sent if r.feed == "location"]
    last = max(r.batch_id for r in places)
    counts = sorted(json.loads(r.document)["count"] for r in places if r.batch_id == last)
    assert counts == sorted(r["count"] for r in Q.seeded_counts(spark, odd_dir).collect())
    # A window's record keeps its id over all batches.
    records = {r.doc_id for r in sent if r.feed == "demographic"}
    assert len(records) == Q.batch_record_counts(spark, odd_dir).count()


def test_event_ingest_stream_equals_batch(spark, odd_dir):
    streamed = T.event_line_ingest(spark, odd_dir)
    from geopulse.functions import lines as L
    from geopulse.operators.parsing import split_for_ingest

    batch = split_for_ingest(read_table(spark, odd_dir, "event_feed").select("line_id", "value"), L.EVENT_FIELDS, 8)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_running_counts_equal_batch_counts_for_any_split(spark, odd_dir):
    feed = read_table(spark, odd_dir, "event_feed")
    root = work_dir(spark, "test-split")
    six_hours = F.floor(F.unix_seconds("received_at") / (6 * 3600))
    replay = ArrivalReplay(spark, feed, six_hours, f"{root}/replay")
    out = f"{root}/out"
    run_replayed(
        replay,
        lambda s: R.running_counts(s, track_day=False)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)),
        f"{root}/checkpoint",
    )
    assert len(replay.keys) > 8
    last = R.last_snapshot(spark, out).select("location", "count")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, Q.location_counts(spark, odd_dir).collect()))


def test_logged_snapshot_options_leave_state_alone(spark, odd_dir):
    seed = read_table(spark, odd_dir, "location_seed")
    blocklist = read_table(spark, odd_dir, "location_blocklist")
    got = T.recoverable_location_log(spark, odd_dir, seed=seed, min_count=3, blocklist=blocklist)
    seeded = C.exclude_keys(C.filter_counts(Q.seeded_counts(spark, odd_dir), min_count=3), blocklist)
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(map(tuple, seeded.collect()))


def test_resume_counts_continues_from_checkpoint(spark):
    root = work_dir(spark, "test-resume")
    replay = ArrivalReplay(spark, _feed(spark), utc_day("received_at"), f"{root}/replay")
    out = f"{root}/out"
    def sink(df, batch_id):
        write_batch(df, out, batch_id)

    totals = []
    for _ in replay.batches():
        R.resume_counts(replay.stream(), f"{root}/checkpoint", sink)
        last = R.last_snapshot(spark, out)
        totals.append(sorted((r.location.split(";")[0], r["count"]) for r in last.collect()))
    assert totals[-1] == [("a", 3), ("b", 2), ("c", 1)]
    assert totals[0] == [("a", 2), ("b", 1)]
