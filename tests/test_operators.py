"""Row positions, sampling, sketches, forecast and clusters against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.operators import joins as J
from geopulse.operators.forecast import ALPHA, SEASONAL_WEIGHT, hourly_load_forecast
from geopulse.operators.positions import join_by_position, with_positions
from geopulse.operators.sampling import edge_rows, sample_with_replacement
from geopulse.operators.sketches import approx_subscribers_per_location, top_locations
from geopulse.operators.summary import profile_table
from geopulse.sources.tables import read_table

from .conftest import rows_of_spark


def _sparse_ids(n: int, seed: int = 3) -> list[int]:
    rng = random.Random(seed)
    ids, current = [], 0
    for _ in range(n):
        current += rng.choice([1, 2, 7, 1000])
        ids.append(current)
    rng.shuffle(ids)
    return ids


@pytest.mark.parametrize("range_width", [1, 7, 100, 10_000])
def test_positions_equal_rank_under_any_split(spark, range_width):
    ids = _sparse_ids(500)
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "row_no bigint, v string").repartition(13)
    positioned, total = with_positions(df, "row_no", range_width=range_width)
    got = {r.row_no: r.pos for r in positioned.collect()}
    assert total == 500
    assert got == {row_no: pos for pos, row_no in enumerate(sorted(ids))}


def test_positional_join_pairs_by_rank_not_key(spark):
    left = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c")], "l bigint, lk string")
    right = spark.createDataFrame([(5, "c"), (9, "a")], "r bigint, rk string")
    pairs = sorted((r.lk, r.rk) for r in join_by_position(left, right, "l", "r").collect())
    assert pairs == [("a", "c"), ("b", "a")]


def test_keyed_enrichment(spark):
    events = spark.createDataFrame(
        [(1, "a", "1", "2"), (2, "b", "1", "2"), (3, "c", "1", "2"), (4, None, "1", "2")],
        "line_id bigint, subscriber string, latitude string, longitude string",
    )
    profiles = spark.createDataFrame(
        [(100, "c", "z1"), (101, "a", "z2"), (102, "a", "z3"), (103, None, "z4")], "row_no bigint, subscriber string, zip string"
    )
    for c in ("sex", "age", "is_private", "is_business", "has_bundle", "arpu", "sim_4g"):
        profiles = profiles.withColumn(c, F.lit(None).cast("string"))
    pairs = sorted((r.line_id, r.profile_row_no) for r in J.enrich_events(events, profiles).collect())
    assert pairs == [(1, 101), (1, 102), (3, 100)]
    cover = J.enrichment_coverage(events, profiles).first()
    assert (cover.accepted, cover.unmatched, cover.single, cover.multiple) == (4, 2, 1, 1)
    assert cover.match_share == pytest.approx(0.5)


def test_sample_is_reproducible_and_uniform(spark):
    ids = _sparse_ids(40, seed=5)
    df = spark.createDataFrame([(i,) for i in ids], "row_no bigint")
    n = 20_000
    a = sample_with_replacement(df.repartition(3), "row_no", n, seed=11)
    b = sample_with_replacement(df.repartition(17), "row_no", n, seed=11)
    rows_a = rows_of_spark(a.select("draw_id", "row_no"))
    assert rows_a == rows_of_spark(b.select("draw_id", "row_no"))
    assert len(rows_a) == n and sorted(r[0] for r in rows_a) == list(range(n))
    other = rows_of_spark(sample_with_replacement(df, "row_no", n, seed=12).select("draw_id", "row_no"))
    assert other != rows_a
    # Every set of rows (here: each single row and the lower half) gets its share within 4 sigma.
    counts = pd.Series([r[1] for r in rows_a]).value_counts()
    p = 1 / 40
    bound = 4 * math.sqrt(p * (1 - p) / n)
    for row_no in ids:
        assert abs(counts.get(row_no, 0) / n - p) <= bound
    lower = set(sorted(ids)[:20])
    share = sum(counts.get(i, 0) for i in lower) / n
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / n)


def test_sample_of_empty_table_is_empty(spark):
    df = spark.createDataFrame([], "row_no bigint, v string")
    assert sample_with_replacement(df, "row_no", 10, seed=1).count() == 0


def test_edge_rows_overlap_when_short(spark):
    df = spark.createDataFrame([(i,) for i in (5, 1, 9)], "row_no bigint")
    got = sorted(tuple(r) for r in edge_rows(df, "row_no", 2).collect())
    assert got == [("head", 1), ("head", 5), ("tail", 5), ("tail", 9)]


def test_profile_table_counts_empty_strings(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (2, None)], "row_no bigint, zip string")
    got = sorted(tuple(r) for r in profile_table(df).collect())
    assert got == [("row_no", "bigint", 3, 3), ("zip", "string", 3, 1)]


def _located_feed(spark, rows):
    """Made-up accepted event lines: (received_at, subscriber, location)."""
    values = [
        (i, ts, f"09.14;{sub};35000000;1;2026-09-14T00:00:00;1789336800;{loc}") for i, (ts, sub, loc) in enumerate(rows)
    ]
    return spark.createDataFrame(values, "line_id bigint, received_at timestamp, value string")


def test_approx_subscribers_within_error(medium_dir, spark):
    feed = read_table(spark, medium_dir, "event_feed")
    got = {r.location: (r.subscribers, r.events) for r in approx_subscribers_per_location(feed).collect()}
    exact = pd.DataFrame(
        [(r.location, r.sub) for r in J.accepted_lines(feed).select(
            L.location_text("value").alias("location"), L.field_text("value", 1).alias("sub")
        ).collect()],
        columns=["location", "sub"],
    )
    truth = exact.groupby("location")["sub"].agg(["nunique", "size"])
    assert set(got) == set(truth.index)
    within5 = 0
    for loc, (est, events) in got.items():
        distinct, size = truth.loc[loc, "nunique"], truth.loc[loc, "size"]
        assert events == size
        err = abs(est - distinct) / distinct
        assert err <= 0.10
        if distinct <= 100:
            assert err <= 0.05
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(got)


def test_top_locations_rank_exact_counts(spark):
    rows = [(dt.datetime(2026, 9, 14), "S", loc) for loc, n in (("a;1", 5), ("b;2", 3), ("c;3", 3), ("d;4", 1)) for _ in range(n)]
    got = [tuple(r) for r in top_locations(_located_feed(spark, rows), k=3).collect()]
    assert sorted(got) == [(1, "a;1", 5), (2, "b;2", 3), (3, "c;3", 3)]


def test_forecast_matches_dense_brute_force(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 9, 14, 0, 0)
    rows = []
    for loc, rate in (("47.1;19.1", 3), ("47.2;19.2", 1)):
        for h in range(60):
            for _ in range(rng.randint(0, rate * (2 if h % 24 in (8, 9) else 1))):
                rows.append((start + dt.timedelta(hours=h, minutes=rng.randint(0, 59)), "S", loc))
    rows.append((start + dt.timedelta(hours=30), "S", "46.0;18.0"))
    got = {r.location: r for r in hourly_load_forecast(_located_feed(spark, rows)).collect()}

    frame = pd.DataFrame(rows, columns=["ts", "sub", "loc"])
    frame["hour"] = frame["ts"].map(lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() // 3600))
    last = frame["hour"].max() - 1  # the newest hour is still filling up
    frame = frame[frame["hour"] <= last]
    target_hod = (last + 1) % 24
    for loc, group in frame.groupby("loc"):
        counts = group.groupby("hour").size()
        hours = list(range(group["hour"].min(), last + 1))
        series = [counts.get(h, 0) for h in hours]
        weights = [(1 - ALPHA) ** (last - h) for h in hours]
        level = sum(w * x for w, x in zip(weights, series)) / sum(weights)
        same = [x for h, x in zip(hours, series) if h % 24 == target_hod]
        expected = SEASONAL_WEIGHT * (sum(same) / len(same)) + (1 - SEASONAL_WEIGHT) * level if same else level
        row = got[loc]
        assert row.forecast == pytest.approx(expected, rel=1e-9)
        assert row.recent_level == pytest.approx(level, rel=1e-9)
        assert row.history_hours == len(hours)
        assert row.last_hour_count == counts.get(last, 0)


def test_late_line_report_against_brute_force(spark):
    from geopulse.operators.counts import late_line_report

    base = dt.datetime(2026, 9, 14, 12, 0, 0)
    epoch = int(base.replace(tzinfo=dt.timezone.utc).timestamp())
    delays = [5, 30, 3601, 7200, 90000, 4000, 10]
    # Made-up lines: event time is arrival minus the delay; one line has junk for its event time.
    values = [(i, base, f"09.14;S;1;1;t;{epoch - d};47.1;19.2") for i, d in enumerate(delays)]
    values.append((99, base, "09.14;S;1;1;t;junk;47.1;19.2"))
    values.append((100, base, "short;line"))
    df = spark.createDataFrame(values, "line_id bigint, received_at timestamp, value string")
    row = late_line_report(df).first()
    late = sorted(d for d in delays if d > 3600)
    assert (str(row.arrival_day), row.lines, row.no_event_time, row.late_lines) == ("2026-09-14", 8, 1, len(late))
    assert row.late_max_seconds == max(late)
    assert row.late_median_seconds == late[math.ceil(0.5 * len(late)) - 1]


@pytest.mark.parametrize("scale", ["medium_dir", "large_dir"])
def test_top_locations_within_error(spark, scale, request):
    from geopulse.operators.counts import location_counts

    feed = read_table(spark, request.getfixturevalue(scale), "event_feed")
    exact = {r.location: r["count"] for r in location_counts(feed).collect()}
    n = sum(exact.values())
    got = top_locations(feed, k=100).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) == 100
    for r in got:
        assert abs(r.estimate - exact[r.location]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[99]
    listed = {r.location for r in got}
    assert all(loc in listed for loc, c in exact.items() if c > kth + 0.002 * n)


def test_forecast_beats_simple_ones_on_held_out_hours(spark, large_dir):
    from geopulse.operators.forecast import forecast_next_hour, hourly_counts

    feed = read_table(spark, large_dir, "event_feed")
    hourly = hourly_counts(feed).persist()
    last = hourly.agg(F.max("hour")).first()[0]
    actual = {(r.location, r.hour): r.n for r in hourly.collect()}
    locations = {loc for loc, _ in actual}
    forecast_error = same_hour_error = persistence_error = 0.0
    for target in range(last - 12, last):  # complete hours
        history = hourly.filter(F.col("hour") < target)
        predicted = {r.location: r for r in forecast_next_hour(history, target - 1).collect()}
        for loc in locations:
            seen = actual.get((loc, target), 0)
            row = predicted.get(loc)
            forecast_error += ((row.forecast if row else 0.0) - seen) ** 2
            same_hour_error += (((row.same_hour_mean or 0.0) if row else 0.0) - seen) ** 2
            persistence_error += (actual.get((loc, target - 1), 0) - seen) ** 2
    hourly.unpersist()
    assert forecast_error < min(same_hour_error, persistence_error)
