"""Streaming jobs (replayed daily batches with restarts) against SQL statements of their expected results."""

from __future__ import annotations

import pytest

from geopulse.plans import queries as Q
from geopulse.plans import expected_sql as S
from geopulse.plans import streams as T

from .conftest import rows_of_duckdb, rows_of_spark

JOBS = [
    (T.count_snapshots, S.COUNT_SNAPSHOTS_SQL),
    (T.changed_count_snapshots, S.CHANGED_COUNT_SNAPSHOTS_SQL),
    (T.seeded_changed_counts, S.SEEDED_CHANGED_COUNTS_SQL),
    (T.blocked_count_snapshots, S.BLOCKED_COUNT_SNAPSHOTS_SQL),
    (T.location_count_upsert, S.LOCATION_COUNT_UPSERT_SQL),
    (T.hourly_event_history, S.HOURLY_EVENT_HISTORY_SQL),
    (T.published_location_log, S.PUBLISHED_LOCATION_LOG_SQL),
    (T.stream_batch_agreement, S.STREAM_BATCH_AGREEMENT_SQL),
    (T.resent_line_filter, S.RESENT_LINE_FILTER_SQL),
    (T.resume_counts, S.RESUME_COUNTS_SQL),
    (T.line_stream_scan, S.LINE_STREAM_SCAN_SQL),
    (T.flatten_message_stream, S.FLATTEN_MESSAGES_SQL),
    (T.enrich_event_stream, S.ENRICH_EVENTS_SQL),
    (T.event_line_ingest, S.EVENT_LINE_INGEST_SQL),
    (T.enriched_line_ingest, S.ENRICHED_LINE_INGEST_SQL),
    (Q.typed_events, S.TYPED_EVENTS_SQL),
    (Q.positional_join, S.POSITIONAL_JOIN_SQL),
    (Q.extract_edge_rows, S.EDGE_ROWS_SQL),
    (Q.profile_summary, S.PROFILE_TABLE_SQL),
    (Q.enrichment_coverage, S.ENRICHMENT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_job_matches_sql_odd(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    cols, expected = rows_of_duckdb(odd_dir, sql)
    assert df.columns == cols
    assert rows_of_spark(df) == expected


def test_changed_location_feed_matches_sql(spark, odd_dir):
    df = T.changed_location_feed(spark, odd_dir)
    cols, expected = rows_of_duckdb(odd_dir, S.CHANGED_LOCATION_FEED_SQL)
    assert df.columns == [*cols, "document"]
    assert rows_of_spark(df.drop("document")) == expected


MORE = [
    (T.extract_file_replay, S.EXTRACT_FILE_REPLAY_SQL),
    (Q.extract_load, S.EXTRACT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[j.__name__ for j, _ in MORE])
def test_extract_jobs_match_sql(spark, odd_dir, medium_dir, job, sql):
    for data_dir in (odd_dir, medium_dir):
        df = job(spark, data_dir)
        cols, expected = rows_of_duckdb(data_dir, sql)
        assert df.columns == cols
        assert rows_of_spark(df) == expected
