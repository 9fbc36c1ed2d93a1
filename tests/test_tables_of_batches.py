"""Tables that batches change in part, and deliveries that are tried again."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geopulse.schemas import LINE_FEED
from geopulse.session import work_dir
from geopulse.streaming import running as R
from geopulse.streaming.delivery import DeliveryJournal, DeliveryRefused
from geopulse.streaming.parted_table import PartedTable
from geopulse.streaming.replay import drain
from geopulse.streaming.sinks import FileTransport

ROWS = "part long, key string, n long"


def added(both):
    return both.groupBy("part", "key").agg(F.sum("n").alias("n"))


def test_a_batch_rewrites_only_its_parts(spark):
    table = PartedTable(spark, work_dir(spark, "test-parts"))
    assert table.current("key string, n long").count() == 0
    batches = [[(1, "a", 1), (2, "b", 1)], [(2, "b", 2), (2, "c", 5)], [], [(3, "d", 1)]]
    for i, rows in enumerate(batches):
        written = table.merge(spark.createDataFrame(rows, ROWS), i, added)
        assert (written is None) == (not rows)
    want = [("a", 1), ("b", 3), ("c", 5), ("d", 1)]
    assert sorted(map(tuple, table.current("").collect())) == want
    versions = spark.read.parquet(table.path).select("part", "version").distinct().collect()
    assert sorted(map(tuple, versions)) == [(1, 0), (2, 0), (2, 1), (3, 3)]
    # Batches that are run again change nothing, not even old ones.
    for i in (3, 1, 0):
        table.merge(spark.createDataFrame(batches[i], ROWS), i, added)
        assert sorted(map(tuple, table.current("").collect())) == want


PREFIX = "9.14;s;35000000;1;2026-09-14T12:00:00;1789380000"
RECORD = f"{PREFIX};47.1;19.2;1052.0;F;34.0;1;0;0;12.5;1.0"


def test_windows_leave_memory_and_late_lines_still_count(spark):
    root, start = work_dir(spark, "test-windows"), dt.datetime(2026, 9, 14, 12)
    # Made-up lines; each run brings new windows, and the last one also a line for the first window.
    for run in range(4):
        at = [start + dt.timedelta(hours=run, seconds=5 * i) for i in range(20)] + [start] * (run == 3)
        spark.createDataFrame([(run * 100 + i, t, RECORD) for i, t in enumerate(at)], LINE_FEED).write.mode("append").parquet(f"{root}/in")
        lines = spark.readStream.schema(LINE_FEED).parquet(f"{root}/in")
        drain(R.publish_window_records(lines, f"{root}/out", FileTransport(f"{root}/docs")), f"{root}/checkpoint")
    counts = {r.batch_start: r["count"] for r in R.window_records(spark, f"{root}/out").collect()}
    assert len(counts) == 80 and counts.pop(start) == 2 and set(counts.values()) == {1}
    assert not os.path.exists(f"{root.removeprefix('file:')}/checkpoint/state")
    sent = spark.read.parquet(f"{root}/docs").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in sent} == {0: 20, 1: 20, 2: 20, 3: 21}


@pytest.mark.parametrize("batches", [1, 3])
def test_hourly_history_is_the_same_for_any_batches(spark, odd_dir, batches):
    feed = spark.read.parquet(f"{odd_dir}/event_feed.parquet")
    writer = R.hourly_history_writer(spark, path := work_dir(spark, "test-hours"))
    for i in range(batches):
        part = feed.where(F.pmod(F.xxhash64("line_id"), F.lit(batches)) == i)
        writer(part, i)
    writer(part, i)
    got = R.hourly_history(spark, path)
    whole = R.hourly_history_writer(spark, other := work_dir(spark, "test-hours"))
    whole(feed, 0)
    want = R.hourly_history(spark, other)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_a_dashboard_is_not_seeded_twice(spark):
    path, docs = work_dir(spark, "test-board"), work_dir(spark, "test-board-docs")
    seed = spark.createDataFrame([("a;1", 5), ("a;1", 1), ("b;2", 2)], "location string, count long")
    changed = spark.createDataFrame([("a;1", 3, dt.date(2026, 9, 14)), (None, 1, dt.date(2026, 9, 14))], "location string, count long, last_day date")
    for _ in range(2):
        board = R.Dashboard(spark, path, FileTransport(docs), seed)
        board.start()
        board.publish(changed, 0)
    assert sorted((r.location, r["count"], r.sends) for r in board.documents().collect()) == [("a;1", 9, 2), ("b;2", 2, 1)]
    sent = spark.read.parquet(docs).collect()
    assert sorted(r.batch_id for r in sent) == [0, 0, 1] and len({r.doc_id for r in sent}) == 2


def accept_later(docs: pd.DataFrame) -> list[bool]:
    """A made-up endpoint that refuses odd documents twice."""
    return [int(d) % 2 == 0 or n >= 2 for d, n in zip(docs["document"], docs["refused"], strict=True)]


def test_only_missing_documents_are_sent_again(spark):
    path = work_dir(spark, "test-journal")
    docs = spark.createDataFrame([(f"d{i}", str(i)) for i in range(10)], "doc_id string, document string")
    for left in (5, 5):
        with pytest.raises(DeliveryRefused, match=f"{left} documents"):
            DeliveryJournal(spark, path, accept_later).send(docs, 4)
    for _ in range(2):  # the second time, nothing is missing
        DeliveryJournal(spark, path, accept_later).send(docs, 4)
    requests = DeliveryJournal(spark, path, accept_later).attempts().groupBy("doc_id").agg(
        F.count_if("accepted").alias("yes"), F.count(F.lit(1)).alias("all")
    )
    assert {r.doc_id: (r.yes, r["all"]) for r in requests.collect()} == {f"d{i}": (1, 3 if i % 2 else 1) for i in range(10)}
