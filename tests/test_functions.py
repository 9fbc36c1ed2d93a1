"""Hand-written cases for line parsing, keys, typed views, encoding and documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geopulse.functions.documents import demographic_document, location_document
from geopulse.functions.encode import encode_line
from geopulse.functions.time import report_time, timestamp_literal
from geopulse.operators import counts as C
from geopulse.operators import parsing as P
from geopulse.operators.messages import flatten_messages

# Six made-up leading event fields shared by the test lines.
PREFIX = "03.10;0000AB12;35000001;1;2024-03-10T09:00:00;1710057600"

LINES = [
    (1, f"{PREFIX};47.100000;19.200000", "ok", "47.100000;19.200000"),
    (2, f"{PREFIX};47.1;19.2", "ok", "47.1;19.2"),
    (3, f"{PREFIX};47.1;19.2;extra", "ok", "47.1;19.2"),
    (4, f"{PREFIX};nan;nan", "ok", "nan;nan"),
    (5, f"{PREFIX};;", "ok", ";"),
    (6, f"{PREFIX};47.1", "short", None),
    (7, "junk", "short", None),
    (8, "a;b;c;d;e;f;latitude;longitude", "header", None),
    (9, "", "blank", None),
    (10, "   ", "blank", None),
    (11, f"{PREFIX}; 47.1;19.2\r", "ok", " 47.1;19.2\r"),
    (12, "a;b;c;d;e;f;Latitude;longitude", "ok", "Latitude;longitude"),
]


def _lines(spark):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 9, 14, 10, 0, i), v) for i, v, _, _ in LINES],
        "line_id bigint, received_at timestamp, value string",
    )


def test_status_and_field_count(spark):
    got = {r.line_id: (r.status, r.n_fields) for r in P.classify_lines(_lines(spark)).collect()}
    for i, value, status, _ in LINES:
        assert got[i][0] == status, value
        assert got[i][1] == len(value.split(";"))


def test_location_keys_are_exact_text(spark):
    got = {r.line_id: r.location for r in P.located_lines(_lines(spark)).collect()}
    expected = {i: loc for i, _, status, loc in LINES if status == "ok"}
    assert got == expected


def test_location_counts_keep_spellings_apart(spark):
    counts = {r.location: r["count"] for r in C.location_counts(_lines(spark)).collect()}
    assert counts["47.1;19.2"] == 2
    assert counts["47.100000;19.200000"] == 1
    assert sum(counts.values()) == sum(1 for *_, s, _ in LINES if s == "ok")


def test_typed_location_counts_merge_spellings(spark):
    rows = C.typed_location_counts(_lines(spark)).collect()
    counts = {(str(r.latitude), str(r.longitude)): r["count"] for r in rows}
    assert counts[("47.100000", "19.200000")] == 4


def test_parse_events_ignores_extra_fields(spark):
    row = P.parse_events(_lines(spark)).filter("line_id = 3").first()
    assert (row.latitude, row.longitude, row.dataset) == ("47.1", "19.2", "03.10")


def test_enriched_last_empty_field_is_kept(spark):
    value = f"{PREFIX};47.1;19.2;1052.0;F;34.0;1;0;0;12.5;"
    df = spark.createDataFrame([(1, dt.datetime(2026, 9, 14), value)], "line_id bigint, received_at timestamp, value string")
    row = P.parse_enriched(df).first()
    assert row.sim_4g == "" and row.age == "34.0"


def test_encode_line_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(encode_line(["x", "y", "z"]).alias("l")).first().l == "a;nan;c"
    assert df.select(encode_line(["x", "y", "z"], null="").alias("l")).first().l == "a;;c"


def test_location_document_example(spark):
    df = spark.createDataFrame([("1.50;2.5", 1)], "location string, count bigint")
    at = timestamp_literal(dt.datetime(2020, 1, 1, 4, 0, 59))
    doc = df.select(location_document("location", "count", report_time(at)).alias("d")).first().d
    assert doc == '{"location":{"lat":"1.50","lon":"2.5"},"timestamp":"2020-01-01T03:00","count":1}'


def test_document_escaping_and_nulls(spark):
    df = spark.createDataFrame([("47.1\r", "19", None, "34.0", 2)], "lat string, lon string, sex string, age string, n bigint")
    at = timestamp_literal(dt.datetime(2020, 1, 1, 4, 0, 59))
    doc = df.select(demographic_document("lat", "lon", "sex", "age", "n", report_time(at)).alias("d")).first().d
    assert doc == (
        '{"location":{"lat":"47.1\\r","lon":"19"},"sex":null,"age":"34.0",'
        '"timestamp":"2020-01-01T03:00","count":2}'
    )


def test_report_time_micros_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Budapest")
    try:
        at = timestamp_literal(dt.datetime(2026, 9, 14, 0, 0, 9, 5))
        row = spark.range(1).select(report_time(at, precision="micros").alias("m"), report_time(at).alias("h")).first()
        assert (row.m, row.h) == ("2026-09-13T23:00:09.000005", "2026-09-13T23:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flatten_messages(spark):
    df = spark.createDataFrame(
        [(1, "x", ["ignored"]), (2, None, ["y", "z"]), (3, None, None), (4, None, []), (5, None, ["a", None]), (1, "x", None)],
        "msg_id bigint, text string, items array<string>",
    )
    rows = sorted(tuple(r) for r in flatten_messages(df).collect() if r.value is not None)
    assert rows == [(1, 0, "x"), (1, 0, "x"), (2, 0, "y"), (2, 1, "z"), (5, 0, "a")]
    assert flatten_messages(df).filter("msg_id = 5").count() == 2


def test_exclude_keys_and_total(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 2), ("c", 1)], "location string, count bigint")
    blocklist = spark.createDataFrame([("a",), ("a",), (" b",)], "location string")
    kept = sorted(tuple(r) for r in C.exclude_keys(counts, blocklist).collect())
    assert kept == [("b", 2), ("c", 1)]
    assert C.excluded_total(counts, blocklist).first().excluded == 3
    empty = blocklist.limit(0)
    assert C.excluded_total(counts, empty).first().excluded == 0


def test_seed_counts_add_repeated_seed_rows(spark):
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "location string, count bigint")
    seed = spark.createDataFrame([("a", 10), ("z", 5), ("z", 1)], "location string, count bigint")
    got = sorted(tuple(r) for r in C.seed_counts(counts, seed).collect())
    assert got == [("a", 12), ("b", 1), ("z", 6)]


def test_filter_counts_never_changes_counts(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "location string, count bigint")
    assert sorted(tuple(r) for r in C.filter_counts(counts, min_count=2).collect()) == [("a", 3)]
    assert C.filter_counts(counts).count() == 2
    assert C.filter_counts(counts, predicate=F.col("location") == "b").first()["count"] == 1


def test_missing_line_is_blank(spark):
    df = spark.createDataFrame([(1, None), (2, "\t \r")], "line_id bigint, value string")
    assert [r.status for r in P.classify_lines(df).orderBy("line_id").collect()] == ["blank", "blank"]


def test_identical_documents_from_different_records_stay_apart(spark):
    # Made-up enriched lines: one record twice, and a copy that differs only in the handset code.
    record = "09.14;0000AB12;{tac};1;2024-03-10T09:00:00;1710057600;47.1;19.2;1052;F;34;1;0;0;12.5;1"
    values = [record.format(tac="35000001"), record.format(tac="35000001"), record.format(tac="35000002")]
    at = dt.datetime(2026, 9, 14, 10, 0, 1)
    df = spark.createDataFrame([(i, at, v) for i, v in enumerate(values)], "line_id bigint, received_at timestamp, value string")
    counts = C.batch_record_counts(df, keys=("record", *C.DEMOGRAPHIC_KEYS))
    docs = counts.select(
        "count", demographic_document("lat", "lon", "sex", "age", "count", report_time(timestamp_literal(at))).alias("d")
    ).collect()
    assert sorted(r["count"] for r in docs) == [1, 2]
    bodies = {r.d.replace(f'"count":{r["count"]}', '"count":n') for r in docs}
    assert len(bodies) == 1
