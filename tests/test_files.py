"""Delimited extract files, the ordered file replay and the feed builders on made-up rows."""

from __future__ import annotations

import math

from geopulse.functions.lines import EVENT_FIELDS
from geopulse.operators.feeds import enriched_feed_lines, event_feed_lines
from geopulse.schemas import CRM_EXTRACT, MSC_EXTRACT
from geopulse.session import work_dir
from geopulse.sources.tables import read_delimited, write_delimited
from geopulse.streaming.file_replay import EXTRACT_HEADER, delivered_lines, stream_extract_file, write_extract_file


def _extract(spark, n=23):
    # Made-up extract rows: sparse row numbers, nulls, padded and lower-case subscribers, repeats.
    rows = []
    for i in range(n):
        sub = " 0a1b2c3d " if i % 5 == 0 else f"{i:08X}"
        lat = None if i % 7 == 0 else f"47.{i:06d}"
        rows.append((i * 3 + 1, "09.14", sub, "35000001", "1", "2026-09-14T00:00:00", "1789336800", lat, "19.000000"))
    rows.append((1000, "09.14", "0000000A", None, "3", "2026-09-14T00:00:00", "1789336800", "47.1", "19.2"))
    rows.append((1001, "09.14", "0000000A", None, "3", "2026-09-14T00:00:00", "1789336800", "47.1", "19.2"))
    return spark.createDataFrame(rows, MSC_EXTRACT)


def test_delimited_round_trip(spark):
    path = f"{work_dir(spark, 'test-delimited')}/msc"
    odd = (1002, "09.14", '"q"', "a\rb", " ", "\\", "nan", "47.1", "19.1\r")  # made-up cells that need care
    table = _extract(spark).union(spark.createDataFrame([odd], MSC_EXTRACT))
    write_delimited(table, path)
    back = read_delimited(spark, path, MSC_EXTRACT)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_extract_file_replay_over_many_chunks(spark):
    root = work_dir(spark, "test-file-replay")
    table = _extract(spark)
    lines = write_extract_file(table, f"{root}/file", lines_per_chunk=4)
    stream_extract_file(spark, f"{root}/file", f"{root}/out", f"{root}/ckpt")
    stream_extract_file(spark, f"{root}/file", f"{root}/out", f"{root}/ckpt")
    got = sorted((r.seq, r.value) for r in delivered_lines(spark, f"{root}/out").collect())
    ordered = sorted(table.collect(), key=lambda r: r.row_no)
    expected = [(0, EXTRACT_HEADER)] + [
        (i + 1, ";".join("" if r[c] is None else r[c] for c in EVENT_FIELDS)) for i, r in enumerate(ordered)
    ]
    assert lines == len(expected) and got == expected


def test_extract_file_replay_resumes_midway(spark):
    root = work_dir(spark, "test-file-resume")
    lines = write_extract_file(_extract(spark), f"{root}/file", lines_per_chunk=2)
    rows = spark.read.text(f"{root}/file")
    for half in (rows.where("chunk < 3"), rows.where("chunk >= 3")):  # the second run finds the rest of the file
        ordered = half.repartition("chunk").sortWithinPartitions("chunk")
        ordered.write.mode("append").partitionBy("chunk").text(f"{root}/watched")
        stream_extract_file(spark, f"{root}/watched", f"{root}/out", f"{root}/ckpt", chunks_per_batch=2)
    got = delivered_lines(spark, f"{root}/out")
    assert sorted(r.seq for r in got.collect()) == list(range(lines))


def test_feed_builders_pair_by_position_and_encode_nulls(spark):
    events = _extract(spark)
    profiles = spark.createDataFrame(
        [(10 + i, "09.14", f"P{i}", None if i == 1 else "1234", "F", "30", "1", "0", "0", "12.50", "1") for i in range(4)],
        CRM_EXTRACT,
    )
    draws = enriched_feed_lines(events, profiles, 4000, seed=3).collect()
    assert len(draws) == 4000 and {r.pos for r in draws} <= {0, 1, 2, 3}
    by_pos = {r.pos: r.line for r in draws}
    assert by_pos[0].startswith("09.14; 0a1b2c3d ;35000001;1;") and by_pos[0].endswith(";nan;19.000000;1234;F;30;1;0;0;12.50;1")
    assert ";nan;F;30;" in by_pos[1]
    for pos in range(4):
        share = sum(1 for r in draws if r.pos == pos) / 4000
        assert abs(share - 0.25) <= 4 * math.sqrt(0.25 * 0.75 / 4000)
    events_only = event_feed_lines(events, 50, seed=3).collect()
    assert len(events_only) == 50 and all(len(r.line.split(";")) == 8 for r in events_only)
