"""Row positions and types of plain files, and moves and audiences of cells, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from geopulse.operators.movement import cell_audience, cell_moves
from geopulse.session import work_dir
from geopulse.sources.plain_files import column_types, numbered_lines, read_plain_file, write_plain_file


@pytest.fixture
def small_pieces(spark):
    """Reads files in pieces of 500 bytes, and keeps small shuffled partitions apart."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rows_of_a_file_in_many_pieces_keep_their_place(spark, small_pieces):
    path = work_dir(spark, "test-plain")
    rows = [(7 * i, f"text {i} " + "x" * (i % 90), None if i % 5 else str(i)) for i in range(800)]
    table = spark.createDataFrame(rows, "row_no long, a string, b string").repartition(6)
    write_plain_file(table, path, "row_no")
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    got = sorted(map(tuple, read_plain_file(spark, path).collect()))
    assert got == [(i, a, b) for i, (_, a, b) in enumerate(rows)]


def test_an_empty_file_has_no_rows(spark):
    path = work_dir(spark, "test-plain")
    spark.createDataFrame([], "value string").write.text(path)
    assert numbered_lines(spark, path).count() == 0
    assert read_plain_file(spark, path, infer=True).columns == ["pos"]


def test_types_are_the_narrowest_that_fit_every_cell(spark):
    columns = {
        "whole": ["1", "-20", None, "0", "9223372036854775807"],
        "big": ["1", "9223372036854775808", "2", "", "3"],
        "label": ["09.20", "9.1", "10.2", "1", "2"],
        "time": [None, "2026-09-14T00:00:00", "2026-09-14T23:59:59", None, "2026-09-15T00:00:00"],
        "no_time": ["2026-02-30T00:00:00", "2026-09-14T00:00:00", None, None, None],
        "spaced": ["1", "2", "3", "4 ", "5\r"],
        "mixed": ["2026-09-14T00:00:00", "5", "x", "6", "7"],
        "empty": [None, "", None, None, None],
    }
    rows = [(i, *cells) for i, cells in enumerate(zip(*columns.values(), strict=True))]
    table = spark.createDataFrame(rows, "pos long, " + ", ".join(f"{c} string" for c in columns))
    want = {
        "whole": ("bigint", 4, 2, 0), "big": ("double", 4, 3, 1), "label": ("string", 5, None, 0),
        "time": ("timestamp_ntz", 3, 0, 1), "no_time": ("string", 2, 2, 0), "spaced": ("string", 5, None, 3),
        "mixed": ("string", 5, None, 1), "empty": ("string", 0, 0, None),
    }
    for parts in (1, 5):
        got = {r.column_name: tuple(r)[1:] for r in column_types(table.repartition(parts)).collect()}
        assert got == want


def test_inferred_columns_have_their_types(spark):
    path = work_dir(spark, "test-plain")
    write_plain_file(spark.createDataFrame([(1, "09.20", "5", "1.5"), (2, "09.21", None, "2")], "n long, day string, k string, x string"), path, "n")
    table = read_plain_file(spark, path, infer=True)
    assert [d for _, d in table.dtypes] == ["bigint", "string", "bigint", "double"]
    assert sorted(map(tuple, table.collect())) == [(0, "09.20", 5, 1.5), (1, "09.21", None, 2.0)]


def event(subscriber, second, lat, lon="19.5"):
    return f"09.14;{subscriber};35000000;1;2026-09-14T10:00:00;{second};{lat};{lon}"


def test_moves_equal_a_plain_walk(spark, small_pieces):
    # Made-up lines: one subscriber has half of them, many share a second, and arrival order is random.
    rnd = random.Random(4)
    rows = [(i, "busy" if i % 2 else f"s{rnd.randrange(9)}", rnd.randrange(60), f"47.{rnd.randrange(4)}") for i in range(1200)]
    lines = [(i, event(s, t, lat)) for i, s, t, lat in rows]
    odd = [event("nan", 1, "47.1"), event("busy", "-1", "47.1"), event("busy", 1, "nan"), event("", 1, "47.1"), "short", ""]
    lines += [(5000 + i, v) for i, v in enumerate(odd)]
    rnd.shuffle(lines)
    got = {
        (str(r.from_latitude)[:4], str(r.to_latitude)[:4]): (r.moves, r.subscribers, pytest.approx(r.mean_seconds))
        for r in cell_moves(spark.createDataFrame(lines, "line_id long, value string")).collect()
    }
    walks, found = defaultdict(list), defaultdict(list)
    for i, s, t, lat in sorted(rows, key=lambda r: (r[2], r[0])):
        walks[s].append((t, lat))
    for s, walk in walks.items():
        for (t, a), (u, b) in zip(walk, walk[1:]):
            if a != b:
                found[a, b].append((s, u - t))
    assert got == {k: (len(v), len({s for s, _ in v}), sum(g for _, g in v) / len(v)) for k, v in found.items()}


def test_repeats_leave_an_audience_as_it_is(spark):
    lines = [event("a", 1, "47.1"), event("a", 2, "47.10"), event("b", 3, "4.71e1"), event("b", 3, "91"), event("A", 1, "47.1")]
    feed = spark.createDataFrame([(v,) for v in lines * 3], "value string")
    people = [("a", "F", "30"), ("a", "F", "30"), ("a", "M", "30"), ("b", "F", "30"), ("b", None, None), (None, "F", "30")]
    profiles = spark.createDataFrame(people * 2, "subscriber string, sex string, age string")
    got = {(r.sex, r.age): r.customers for r in cell_audience(feed, profiles).collect()}
    assert got == {("F", "30"): 2, ("M", "30"): 1, (None, None): 1}
