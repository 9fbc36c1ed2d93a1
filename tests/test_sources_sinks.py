"""Line stream sources, console preview and HTTP delivery (with a stand-in connection)."""

from __future__ import annotations

import http.client
import os

import pytest

from geopulse.session import work_dir
from geopulse.sources.streams import preview_stream, replay_files
from geopulse.streaming import sinks
from geopulse.streaming.replay import drain


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_replayed_files_keep_lines_exactly(spark):
    root = work_dir(spark, "test-lines")
    folder = _local(f"{root}/in")
    os.makedirs(folder)
    # Made-up feed lines: a carriage return, an empty line, spaces and accents.
    files = {
        "a.txt": ["9.14;A;1;1;t;1;47.1;19.2\r", "", "   ", "ő;x"],
        "b.txt": ["09.14;B;2;3;t;2;47.100000;19.200000", "dataset;subscriber;TAC;type;timestamp;unix;latitude;longitude"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    out = f"{root}/out"
    stream = replay_files(spark, folder, files_per_batch=1)
    drain(stream.writeStream.format("parquet").option("path", out), f"{root}/checkpoint")
    drain(replay_files(spark, folder, 1).writeStream.format("parquet").option("path", out), f"{root}/checkpoint")
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == sorted(line for lines in files.values() for line in lines)


def test_preview_stream_runs(spark):
    root = work_dir(spark, "test-preview")
    folder = _local(f"{root}/in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("x\ny\n")
    drain(preview_stream(replay_files(spark, folder), n=1), f"{root}/checkpoint")
    assert sinks.preview(spark.range(3), 2) and len(sinks.preview(spark.range(3), 2)) == 2


class _Recorder:
    """Stand-in for an HTTP connection: records requests, answers with fixed statuses."""

    requests: list = []
    statuses: list = []

    def __init__(self, netloc, timeout=None):
        self.netloc = netloc

    def request(self, method, target, body=None, headers=None):
        self.requests.append((self.netloc, method, target, body, headers))

    def getresponse(self):
        status = self.statuses.pop(0) if self.statuses else 200

        class _Response:
            reason = "stand-in"

            def __init__(self, code):
                self.status = code

            def read(self):
                return b""

        return _Response(status)

    def close(self):
        pass


def test_http_delivery_one_request_per_document(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPConnection", _Recorder)
    _Recorder.requests, _Recorder.statuses = [], [201, 200]
    rows = [{"doc_id": "abc", "document": '{"count":1}'}, {"doc_id": "d/e", "document": '{"count":2}'}]
    sinks._post_partition("http://dash.example:9200/index/doc", "PUT", 5.0, rows)
    assert [(r[0], r[1], r[2]) for r in _Recorder.requests] == [
        ("dash.example:9200", "PUT", "/index/doc/abc"),
        ("dash.example:9200", "PUT", "/index/doc/d%2Fe"),
    ]
    assert all(r[4]["Content-Type"] == "application/json" for r in _Recorder.requests)


def test_http_delivery_fails_on_error_status(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPConnection", _Recorder)
    _Recorder.requests, _Recorder.statuses = [], [503]
    with pytest.raises(RuntimeError, match="503"):
        sinks._post_partition("http://dash.example/docs", "PUT", 5.0, [{"doc_id": "x", "document": "{}"}])


def test_http_transport_needs_url():
    with pytest.raises(ValueError):
        sinks.HttpTransport("")


def test_command_line_finds_jobs_by_name():
    from geopulse.__main__ import find_job
    from geopulse.plans import queries, streams

    assert find_job("location_counts") is queries.location_counts
    assert find_job("count_snapshots") is streams.count_snapshots
    for bad in ("nosuchjob", "_feed", "has_checkpoint"):
        with pytest.raises(SystemExit):
            find_job(bad)
